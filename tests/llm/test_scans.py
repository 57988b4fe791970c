"""URL rules, secrets and licences. All credentials and URLs here are made up for the test."""

from funnelscope.llm import jobs, license_scan, secret_scan, url_filter


def test_url_rules(spark):
    urls = {
        "HTTPS://WWW.Example.COM/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://a.example.com/EN/": ("a.example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://net/es/?a://b": ("net", "/es/", "net/es/", "block"),
        "http://b.com#/": ("b.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = sorted(tuple(r) for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect())
    assert [r[1:] for r in rows] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0
    assert [r["verdict"] for r in url_filter.judge_urls(pages.limit(1), []).collect()] == ["allow"]


def test_colliding_keys_do_not_decide(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda x: 7)
    path = tmp_path / "rules"
    path.write_bytes(url_filter.rule_bytes([("block", "a.org/"), ("allow", "b.org/"), ("block", "c.org/x")]))
    found = url_filter.RuleFile(str(path)).longest([("b.org", "/x"), ("d.org", "/x"), ("w.c.org", "/xy")])
    assert found == [("allow", "b.org/"), None, ("block", "c.org/x")]


def test_secrets_and_their_parts():
    access, key = "AKIA" + "Q7RT" * 4, "aB3" + "xY9/k" * 7 + "Zz"
    kinds = lambda text: [x[0] for x in secret_scan.find_secrets(text)]
    assert kinds(f"{access} then {key} at https://store.example/x") == ["access", "key", "endpoint"]
    assert kinds(f"{key} at https://store.example/x") == []
    assert kinds(f"{access}\n\n{key}") == ["access"]
    assert kinds(access + " x" * 300 + " " + key) == ["access"]
    assert kinds("PassWord = 'abc12' Token:\"abcdef\"") == ["assign"]
    assert secret_scan.find_secrets("é token=0123456789abcdef01234567") == [("assign", 2, 32, None), ("hex", 8, 32, None)]
    assert kinds("AKIA123 " + "a" * 23) == []


def test_weak_parts_complete_each_other():
    key, long_key, temporary = "aB3" + "xY9/k" * 7 + "Zz", "aB3/" + "xY9+k" * 16 + "Zz==", "ASIA" + "Q7RT" * 4
    kinds = lambda text: [x[0] for x in secret_scan.find_secrets(text)]
    assert len(long_key) == 88
    assert kinds(f"{key} at https://s3.store.example/x") == ["key", "endpoint"]
    assert kinds(f"{temporary}\n{key}") == ["temporary", "key"]
    assert kinds(f"AccountName=photos;AccountKey={long_key};Endpoint=https://photos.blob.store.example/") == ["account", "key", "endpoint"]
    assert kinds(f"postgres://db.example/x with {'Q7r' * 12}") == ["endpoint", "key"]
    assert kinds(f"{temporary}\n\n{key}") == kinds(temporary) == kinds(key) == kinds("user: anna at https://api.store.example/") == []


def test_a_partner_that_starts_far_away_but_ends_nearby():
    """The address is long and holds an account name near its start; all of it is made up for the test."""
    key = "aB3" * 13 + "x"
    address = "https://s3.example.com/?user=anna&q=" + "z-" * 250
    found = secret_scan.find_secrets(f"{address} {key}")
    assert ("endpoint", 0, len(address), len(address) + 1) in found
    assert ("key", len(address) + 1, len(address) + 41, 0) in found


def test_secret_rows(spark):
    docs = spark.createDataFrame([(1, "secret: abcdef"), (1, "secret: abcdef"), (2, None), (3, "")], "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    rows = sorted((r["doc_id"], r["s"]) for r in found.select("doc_id", secret_scan.span_list("findings").alias("s")).collect())
    assert rows == [(1, "assign:0:14"), (1, "assign:0:14"), (2, ""), (3, "")]


def test_licenses(spark):
    full = next(t for name, t in license_scan.TEMPLATES if name == "ISC")
    rows = [(1, "Some text.\nReleased under the MIT license!\nMore."), (2, full.replace("any purpose", "every purpose")), (3, None), (4, "the license is under the bed"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(m["license"], m["start"]) for m in r["matches"]] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {1: [("MIT", 11)], 2: [("ISC", 0)], 3: [], 4: [], 5: []}


def test_sizes_prune_no_match():
    """Without the size bounds the best template is the same."""
    templates = license_scan.LicenseTemplates()
    for _, text in license_scan.TEMPLATES:
        own = license_scan.bigrams(text + " and more")
        scores = [2 * len(own & b) / (len(own) + n) for n, _, b in templates.sets]
        best = templates.best(text + " and more")
        assert (best[0] if best else 0) == (max(scores) if max(scores) >= templates.threshold else 0)


def test_license_of_several_paragraphs_inside_a_long_text():
    full = next(t for name, t in license_scan.TEMPLATES if name == "MIT" and len(t) > 500)
    notice = " ".join(full.split()).replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    before, after = (" ".join(f"{word} number {i} went by." for i in range(400)) for word in ("Boat", "Train"))
    text = f"{before}\n\n{notice}\n\n{after}\n\n{notice}"
    found = license_scan.LicenseTemplates().scan(text)
    second = text.rindex(notice)
    assert notice.count("\n\n") == 2
    assert [x[:3] for x in found] == [("MIT", len(before) + 2, len(before) + 2 + len(notice)), ("MIT", second, len(text))]


def test_runs_are_the_closest_of_all():
    """The best Dice coefficient of any run of lines is found, with lines missing, repeated and mixed in."""
    templates = license_scan.LicenseTemplates((("x", "a b c d e f g h i j k l m n o p"),))
    for text in ("a b c d\ne f g h\ni j k l\nm n o p", "q r\na b c d\na b c d\ne f g h\ni j k l\nm n o p\nq", "a b c d\ne f g h\ni j k l m\n" * 3, "a b c d e f\nz\ng h i j k l m n o p\na b c"):
        lines = text.strip().split("\n")
        runs = ["\n".join(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        best = max((match[0] for run in runs if (match := templates.best(run))), default=None)
        assert max((x[3] for x in templates.scan(text)), default=None) == best


def test_every_family_of_licenses():
    templates = license_scan.LicenseTemplates()
    names = lambda text: [x[0] for x in templates.scan(f"A first line about boats.\n\n{text}\n\nAnd a last line about trains.")]
    gnu = "# This {0} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {1}General Public License as published by\n# the Free Software Foundation; either version {2} of the License, or\n# (at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("program", "", "2"),
        "GPL-3.0": gnu.format("program", "", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser ", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser ", "3"),
        "AGPL-3.0": gnu.format("program", "Affero ", "3"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "BSD-2-Clause": license_scan._BSD.format(third="").replace("COPYRIGHT HOLDERS", "AUTHOR").replace("2. ", "\n\n* "),
        "BSD-3-Clause": license_scan._BSD.format(third=license_scan._THIRD).replace("the copyright holder nor", "Example Inc. nor").replace("3. ", "\n\n* "),
    }
    assert {name: names(text) for name, text in notices.items()} == {name: [name] for name in notices}
    assert {name: set(names(text)) for name, text in license_scan.TEMPLATES if len(text) > 5000} == {name: {name} for name in license_scan.FULL_TEXTS if name != "Unlicense"}


def test_urls_against_every_rule(spark):
    """Each rule tried on its own, for hosts of few and of very many labels."""
    rules = [*jobs.URL_RULES, ("block", "a.b.c.example.org/x")]
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "notexample.com", "a.b.c.example.org", "b.c.example.org", "z.a.b.c.example.org", "x." * 100_000 + "net"]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en/", "/es/a", "/x?y", "/fr")]

    def judged(url):
        host, path = url_filter.split_url(url)
        fits = [(len(r), v, r) for v, r in rules for own, _, start in [r.partition("/")] if f".{host}".endswith(f".{own}") and path.startswith(f"/{start}")]
        return max(fits)[1:] if fits else ("allow", None)

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [(r.verdict, r.rule) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()] == [judged(u) for u in urls]


def test_rule_verdicts_come_in_order(spark, odd_dir):
    found = jobs.document_rule_verdicts(spark, odd_dir)
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
