"""Personal data in texts, replaced by surrogates of the same kind.

Mail addresses, phone and card numbers, IPv4 addresses, national ids of the form
000-00-0000 and names after a title are found by patterns. Each is replaced by
a value that looks like it: digits stay digits in the same format, a card number
keeps its issuer digit and a valid check digit, letters keep case and script, and
a first name after a title keeps its gender, where the title tells it. A name found
after a title is also replaced wherever else its words stand in the same text. The
surrogate follows from a secret key and the value alone, so one person stays one person in the whole corpus, also
where a number is written with other separators.

Two values must not become one. All distinct values of the corpus are tried
against each other and against the surrogates' own collisions; a value whose
surrogate is taken, or is itself a real value, draws again. Almost none do, so
documents are rewritten in place, and only the few that hold such a value are
joined with its number of draws. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.columns import let
from funnelscope.llm.shared import keep

#: Titles before a name, by gender; n tells none.
TITLES = {
    "f": "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Dra|Doctora|Profesora|Professorin|Госпожа|Κυρία",
    "m": "Mr|Sir|Herr|Monsieur|Señor|Господин|Κύριος",
    "n": "Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesor|Mx|Rev|Reverend|Доктор|Профессор|Δρ",
}
#: The letters that titles begin with. Only where one stands are the titles tried, not at every place of a text.
INITIALS = "".join(sorted({title[0] for titles in TITLES.values() for title in titles.split("|")}))
_ONE_TITLE = rf"(?=[{INITIALS}])(?:{'|'.join(TITLES.values())})(?!\p{{L}})\.?"
#: One title or several, as in Frau Prof. Dr.
_TITLE = rf"{_ONE_TITLE}(?: {_ONE_TITLE})*"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
#: What is found, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "phone": r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    rf"|\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9](?:(?! {_ADDRESS})[ .-]?[0-9]){{3,13}}(?![0-9])"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])|(?<![0-9.-])[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}(?![0-9])",
    "address": rf"(?<![0-9.]){_ADDRESS}",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9.])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{1,7}|[0-9]{4}([ -])[0-9]{6}\3[0-9]{5})(?![0-9])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){_TITLE} \p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+){{0,2}}",
    # With the 0 before an area code: 9 to 12 digits that do not begin with a date.
    "national phone": r"(?<![\p{L}0-9]|[0-9][.,-])(?![0-9]{2}(?<mark>[ ./-])[0-9]{2}\k<mark>(?:19|20)[0-9]{2}(?![0-9])|[0-9]{2}[./](?:19|20)[0-9]{2} ?-)"
    rf"(?:\(0[1-9][0-9]{{0,4}}\)(?:(?! {_ADDRESS})[ ./-]?[0-9]){{5,9}}|0[1-9](?:(?! {_ADDRESS})[ ./-]?[0-9]){{7,10}})(?![0-9])",
}
ANY = "|".join(PATTERNS.values())
_BEFORE_NAME = rf"^{_TITLE} (?=\p{{Lu}})"
#: A text without any of these holds nothing to replace; far cheaper to look for.
HINT = rf"[0-9@]|{_ONE_TITLE} \p{{Lu}}"
#: Syllables of names, sixteen for each script, and the endings of first names by gender.
SYLLABLES = {
    "latin": ("ba da ka la ma na ra sa be de le me ne re se te", "na", "no"),
    "cyrillic": ("ба да ка ла ма на ра са бе де ле ме не ре се те", "на", "н"),
    "greek": ("βα δα κα λα μα να ρα σα βε δε λε με νε ρε σε τε", "να", "νος"),
}
#: Draws after which a value grows longer, should its format have no free values left, and after which there is no hope.
PATIENCE, LAST = 4, 40


def kind_of(value: Column) -> Column:
    """The kind of a found value."""
    digits = F.regexp_count(value, F.lit("[0-9]"))
    return (
        F.when(value.contains("@"), "email").when(value.rlike(r"^\p{L}"), "name")
        .when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "address").when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "id")
        .when(value.rlike(r"^[+(]") | (digits <= 12), "phone").otherwise("card")
    )


def parts_of(value: Column, names: Column | None = None) -> Column:
    """(kind, core) of what gets a surrogate: digits without separators, an address in lower case, each word of a name.

    With the ``names`` of its text, a word has the same kind at every place there.
    """
    part = lambda kind, core: F.struct(kind.alias("kind"), core.alias("core"))
    title = F.regexp_extract(value, _BEFORE_NAME, 0)
    words = F.split(F.substr(value, F.char_length(title) + 1), "[ -]")
    if names is None:
        has = lambda gender: title.rlike(rf"(?<!\p{{L}})(?:{TITLES[gender]})(?!\p{{L}})")
        gender = F.when(has("f"), "name-f").when(has("m"), "name-m").otherwise("name")
        name = F.transform(words, lambda w, i: part(F.when((i == 0) & (F.size(words) > 1), gender).otherwise("name"), F.lower(w)))
    else:
        gendered = lambda w: F.get(F.filter(names, lambda n: (n["core"] == F.lower(w)) & (n["kind"] != "name")), F.lit(0))["kind"]
        name = F.transform(words, lambda w: part(F.coalesce(gendered(w), F.lit("name")), F.lower(w)))
    kind = kind_of(value)
    plain = F.when(kind == "email", F.lower(value)).when(kind == "address", value).otherwise(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(kind == "name", name).otherwise(F.array(part(kind, plain)))


def surrogate(kind: Column, core: Column, draws: Column, key: str) -> Column:
    """The surrogate of a core after so many failed draws."""
    secret = F.lit(key)
    seed = F.sha2(F.concat(secret, F.sha2(F.concat_ws("|", secret, kind, core, draws.cast("string")), 256)), 256)
    return let(seed, lambda s: _drawn(kind, core, draws, s))


def _drawn(kind: Column, core: Column, draws: Column, seed: Column) -> Column:
    draw = lambda i, n: F.pmod(F.xxhash64(seed, i), F.lit(n)).cast("int")
    pick = lambda letters, i: F.substr(F.lit(letters), draw(i, len(letters)) + 1, F.lit(1))

    letter = lambda c, i: F.when(c.rlike("[0-9]"), pick("0123456789", i)).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)
    domain = F.regexp_extract(core, r"\.[a-z]+$", 0)
    local = F.substr(core, F.lit(1), F.char_length(core) - F.char_length(domain))
    longer = F.greatest(draws - PATIENCE, F.lit(0))
    email = F.concat(F.array_join(F.transform(F.split(F.concat(F.repeat(F.lit("a"), longer), local), ""), letter), ""), domain)

    octets = [draw(F.lit(0), 89) + 11, *(draw(F.lit(i), 254) + 1 for i in (1, 2, 3))]
    address = F.concat_ws(".", *(o.cast("string") for o in octets))

    # A phone number keeps its country, other numbers their first digit.
    fixed = F.when((kind == "phone") & ~core.startswith("1"), 2).otherwise(1)
    length = F.char_length(core) + longer
    digit = lambda i: F.when(i < fixed, F.substr(core, i + 1, F.lit(1)).cast("int")).otherwise(draw(i, 10))
    digits = F.transform(F.sequence(F.lit(0), length - 1), digit)
    doubled = lambda d, i: F.when((length - i) % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    checked = lambda ds: F.concat(F.slice(ds, F.lit(1), length - 1), F.array(F.pmod(-F.aggregate(F.transform(F.slice(ds, F.lit(1), length - 1), doubled), F.lit(0), lambda a, d: a + d), F.lit(10))))
    number = F.array_join(F.when(kind == "card", let(digits, checked)).otherwise(digits), "")

    def word(script: str) -> Column:
        syllables, female, male = SYLLABLES[script]
        chosen = F.transform(F.sequence(F.lit(0), draws + 4), lambda i: F.get(F.split(F.lit(syllables), " "), draw(i, 16)))
        return F.concat(F.array_join(chosen, ""), F.when(kind == "name-f", female).when(kind == "name-m", male).otherwise("r" if script == "latin" else ""))

    name = F.when(core.rlike(r"^\p{IsCyrillic}"), word("cyrillic")).when(core.rlike(r"^\p{IsGreek}"), word("greek")).otherwise(word("latin"))
    return F.when(kind == "email", email).when(kind == "address", address).when(kind.startswith("name"), name).otherwise(number)


def written_as(value: Column, new: Column) -> Column:
    """The surrogates of a value's parts in the value's own format."""
    first = F.get(new, F.lit(0))
    fill = lambda a, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(a["text"], F.substr(first, a["used"] + 1, F.lit(1))).alias("text"), (a["used"] + 1).alias("used"))
    ).otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["used"].alias("used")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    number = F.aggregate(F.split(value, ""), start, fill, lambda a: F.concat(a["text"], F.substr(first, a["used"] + 1, F.char_length(first))))
    plain = F.regexp_replace(value, _BEFORE_NAME, "")
    shout, gaps = plain.rlike(r"^[^\p{Ll}]+$"), F.regexp_extract_all(plain, F.lit("[ -]"), F.lit(0))
    names = F.array_join(F.transform(new, lambda w, i: F.concat(F.when(shout, F.upper(w)).otherwise(F.initcap(w)), F.coalesce(F.get(gaps, i), F.lit("")))), "")
    kind = kind_of(value)
    return F.when(kind == "name", F.concat(F.regexp_extract(value, _BEFORE_NAME, 0), names)).when(kind.isin("email", "address"), first).otherwise(number)


def found_values(text: Column) -> Column:
    """The personal data of a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def names_of(values: Column) -> Column:
    """(kind, core) of the name words after titles, among the found values of a text."""
    return F.flatten(F.transform(F.filter(values, lambda v: kind_of(v) == "name"), lambda v: parts_of(v)))


def with_mentions(names: Column) -> Column:
    """The pattern of all that is replaced in a text with these names: also their words without a title, with a capital."""
    word = F.concat(F.lit(r"(?=\p{Lu})(?iu:"), F.array_join(F.array_distinct(names["core"]), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])"), word, F.lit("(?:[ -]"), word, F.lit(")*+"))


def redraws(parts: DataFrame, key: str) -> DataFrame | None:
    """(kind, core, draws) of the values that drew more than once; None where there are none.

    ``parts`` holds each (kind, core) of the corpus once.
    """
    left, taken, moved, draws = parts, parts.withColumnRenamed("core", "new"), None, 0
    while True:
        tried = left.select("kind", "core", surrogate(F.col("kind"), F.col("core"), F.lit(draws), key).alias("new"))
        won = keep(tried.groupBy("kind", "new").agg(F.min("core").alias("core")).join(taken, ["kind", "new"], "left_anti"), "surrogates")
        if draws:
            now = won.select("kind", "core", F.lit(draws).alias("draws"))
            moved = moved.union(now) if moved else now
        left = keep(left.join(won, ["kind", "core"], "left_anti"), "surrogates-left")
        if left.isEmpty():
            return moved
        if draws == LAST:
            raise ValueError("too many distinct values for their formats: no surrogates are left")
        taken, draws = taken.union(won.select("kind", "new")), draws + 1


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The same rows and columns with surrogates in the text, and ``n_replaced``, the number of replaced values.

    All values of the whole texts are replaced, however long these are; a text
    without any stays as it is, byte for byte, and so does null. Names are found by
    their titles: one that has no title anywhere in its text stays. A column called
    ``n_replaced`` is overwritten, and a table without rows stays without. ``key`` is
    the secret that surrogates depend on.
    """
    text = F.col(text_column).cast("string")
    values = docs.select(F.explode(found_values(text)).alias("value")).distinct()
    parts = keep(values.select(F.inline(parts_of(F.col("value")))).distinct(), "personal-data")
    moved = redraws(parts, key)
    # The input's columns travel in one, so that none of them can be taken for one of ours.
    columns = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("own"), text.alias("text"), F.coalesce(found_values(text), F.array().cast("array<string>")).alias("values"))
    found = found.withColumn("names", names_of(F.col("values")))
    found = found.withColumn("pattern", F.when(F.size("names") > 0, with_mentions(F.col("names"))))
    found = found.withColumn("values", F.when(F.col("pattern").isNull(), F.col("values")).otherwise(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))
    if moved is None:
        draws = lambda part: F.lit(0)
    else:
        # By a hash of the text, how often its rare values drew: a few rows, joined with few documents.
        texts = docs.select(F.xxhash64(text).alias("digest"), F.explode(found_values(text)).alias("value")).distinct()
        texts = texts.select("digest", F.inline(parts_of(F.col("value")))).distinct().join(moved, ["kind", "core"])
        again = texts.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "core"), "draws"))).alias("draws"))
        found = found.join(again, F.xxhash64("text") == F.col("digest"), "left")
        draws = lambda part: F.coalesce(F.element_at("draws", F.concat_ws("|", part["kind"], part["core"])), F.lit(0))
    anew = lambda value: written_as(value, F.transform(parts_of(value, F.col("names")), lambda p: surrogate(p["kind"], p["core"], draws(p), key)))
    between = F.when(F.col("pattern").isNull(), F.split("text", ANY, -1)).otherwise(F.split("text", F.col("pattern"), -1))
    joined = let(F.transform("values", anew), lambda new: F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), ""))
    result = F.when(F.size("values") > 0, joined).otherwise(F.col("text"))
    return found.select(*((result if c == text_column else F.col("own").getField(c)).alias(c) for c in columns), F.size("values").cast("long").alias("n_replaced"))
