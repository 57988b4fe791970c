"""All values and texts here are made up for the test."""

from funnelscope.llm import surrogates


def replaced(spark, rows, key="secret"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_replaced string")
    result = surrogates.replace_personal_data(docs, key)
    return [(r["text"], r["n_replaced"]) for r in sorted(result.collect())]


def checksum(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def test_kinds_and_formats(spark):
    mail, upper, card, dashed, phone, address, names, nothing, null, version = replaced(
        spark,
        ["to a.b1@site7.example.com!", "A.B1@SITE7.example.com", "4565410125667261", "4565-4101-2566-7261", "+1 (619) 555-0053 4565410125667261", "at 10.2.3.4.",
         "Mrs Anna Smith met Mr. Smith", "no data, 12 or 3.4", None, "version 1.2.3"],
    )
    assert mail[1] == 1 and "a.b1" not in mail[0] and mail[0].startswith("to ") and mail[0].endswith(".com!")
    assert upper[0] == mail[0][3:-1]
    assert card[0][0] == "4" and len(card[0]) == 16 and card[0] != "4565410125667261" and checksum(card[0]) == 0
    assert dashed[0].replace("-", "") == card[0] and dashed[0].count("-") == 3
    assert phone[1] == 2 and phone[0].startswith("+1 (") and phone[0].endswith(" " + card[0]) and "619" not in phone[0][:8]
    assert address[1] == 1 and address[0].count(".") == 4
    words = names[0].split()
    assert names[1] == 2 and words[0] == "Mrs" and words[1].endswith("na") and words[2] == words[5] and "Smith" not in names[0]
    assert (nothing, null, version) == (("no data, 12 or 3.4", 0), (None, 0), ("version 1.2.3", 0))


def test_distinct_values_stay_distinct(spark):
    # With one free letter on each side, most first draws collide.
    texts = [f"{a}@{b}.co" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    result = replaced(spark, texts)
    assert len({t for t, _ in result}) == len(texts)


def test_key_and_empty_table(spark):
    assert replaced(spark, ["a.bcdefg@site.org"], "one") != replaced(spark, ["a.bcdefg@site.org"], "two")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert surrogates.replace_personal_data(docs, "k").count() == 0


def test_names_are_replaced_without_their_title_too(spark):
    anna, doctor, stacked, other, surname, inner = replaced(
        spark,
        ["Anna came. Mrs Anna Smith called. Anna Smith said that SMITH will not. Smithson and anna stay.", "Dr. Anna Smith and Prof. Lee met. Lee left with Mrs Anna Smith.",
         "Frau Prof. Dr. Maria Drake spoke; Drake left.", "Anna Smith has no title here.", "Mr Herr and Mrs Drake", "Mr McDonald ate. McDonald left."],
    )
    words = anna[0].replace(".", "").split()
    first, last = words[3], words[4]
    assert anna[0] == f"{first} came. Mrs {first} {last} called. {first} {last} said that {last.upper()} will not. Smithson and anna stay." and anna[1] == 4
    assert first.endswith("na") and "Anna" not in anna[0] and "Smith " not in anna[0]
    lee = doctor[0].split()[5]
    assert lee != "Lee" and doctor[0] == f"Dr. {first} {last} and Prof. {lee} met. {lee} left with Mrs {first} {last}."
    drake = surname[0].split()[-1]
    assert stacked[0].startswith("Frau Prof. Dr. ") and stacked[0].endswith(f"na {drake} spoke; {drake} left.") and drake != "Drake"
    assert other == ("Anna Smith has no title here.", 0) and surname[1] == 2 and "Herr" not in surname[0]
    assert inner[1] == 2 and "McDonald" not in inner[0]


def test_titles_are_tried_only_at_their_first_letters(spark):
    titles = [title for group in surrogates.TITLES.values() for title in group.split("|")]
    assert set(surrogates.INITIALS) == {title[0] for title in titles}
    assert surrogates.HINT.count(f"(?=[{surrogates.INITIALS}])") == 1
    result = replaced(spark, [f"so {title} Drake said" for title in titles] + ["so mr Drake said", "M Drake", "", None])
    for title, (text, n) in zip(titles, result):
        assert n == 1 and text.startswith(f"so {title} ") and text.endswith(" said") and "Drake" not in text
    assert result[len(titles) :] == [("so mr Drake said", 0), ("M Drake", 0), ("", 0), (None, 0)]


def test_phone_numbers_of_many_forms(spark):
    phones = ["06 12 34 56 78", "0171 1234567", "020 7946 0958", "555 123 4567", "+33 6 12 34 56 78", "0151 12345678", "0171/1234567", "06.12.34.56.78", "0612345678",
              "(020) 7946 0958", "(0171) 1234567", "+44 20 7946 0958", "+49 (0) 171 1234567", "+491711234567", "03-1234-5678", "555-123-4567"]
    others = ["01.02.2024 10:30", "01.02.24 10:30", "05-12-2023 12 34 56", "2024-01-02 03:04", "01.2024-12.2024", "0.123456789", "1 000 000 000"]
    result = replaced(spark, [f"Call {p}, or 10 times." for p in phones] + others)
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    for phone, (text, n) in zip(phones, result):
        assert n == 1 and phone not in text and text.endswith(", or 10 times.") and shape(text) == shape(f"Call {phone}, or 10 times."), phone
    assert result[len(phones) :] == [(x, 0) for x in others]
    (both, n), = replaced(spark, ["+33 6 12 34 56 78 10.2.3.4 0123 4567 8901 2345 078-05-1120"])
    assert n == 4 and "10.2.3.4" not in both and "2345" not in both


def test_long_and_odd_texts(spark):
    far = "x@" + "a." * 20_000 + "com"
    crowd = "Mrs Smith: " + "Smith " * 5_000
    double, long, names = replaced(spark, ["Mrs Anna-Maria Smith", f"to {far} now", crowd])
    first, last = double[0].removeprefix("Mrs ").split(" ")
    assert first.count("-") == 1 and first.istitle() and last.isalpha()
    assert long[1] == 1 and far not in long[0] and long[0].endswith(".com now")
    assert "Smith" not in names[0]


def test_columns_of_the_input_come_back(spark):
    clashing = ["names", "_names", "pattern", "values", "draws", "digest", "own", "kind", "n_replaced"]
    docs = spark.createDataFrame([("Mr Ian Brown", *clashing)], ["text", *clashing])
    row = surrogates.replace_personal_data(docs, "secret").first().asDict()
    assert "Brown" not in row.pop("text") and row.pop("n_replaced") == 1
    assert row == {c: c for c in clashing if c != "n_replaced"}
    assert surrogates.replace_personal_data(docs.limit(0), "secret").collect() == []
