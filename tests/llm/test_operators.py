"""The corpus operators on small rows made up here, checked by brute force, round trips or planted cases."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

import corpus_pipeline
from clickmart.llm import (archives, contamination, language, licenses, mixing, pages, passages, quality, simhash,
                           urls)
from clickmart.llm.common import WORD_PATTERN

WORDS = "stone river cloud amber violin market window garden copper lantern meadow signal harbor thimble walnut".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, a passage in several documents, and odd rows, with a column that clashes."""
    shared = prose(99, 60)
    texts = [prose(i, 40 + i) for i in range(12)]
    texts += [texts[0], texts[1] + " end", f"{texts[2]} {shared}", f"{shared} {texts[3]}", shared]
    texts += [None, "", " \n ", "word", "a a a a a a a a", "é" * 70, prose(7, 20_000), "\U0001F600 " * 60]
    rows = [(i, t, "en", f"src{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_words int")


def distinct_rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_equal_a_plain_count(docs):
    found = distinct_rows(quality.quality_rules(docs))
    for row in docs.collect():
        text = row["text"] or ""
        words = re.findall(WORD_PATTERN, text)
        windows: dict = {}
        for i in range(len(words) - 2):
            windows.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        got = found[row["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert got["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got["base_failed"] and got["kept"])


def test_quality_rejects_menus_and_keeps_prose(spark):
    menu = " | ".join(prose(1, 100).split())
    lines = "\n".join(prose(i, 15) for i in range(8))
    found = quality.quality_rules(spark.createDataFrame([(1, lines), (2, menu)], "doc_id int, text string"))
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {1: True, 2: False}


def test_near_duplicates_equal_all_pairs(docs):
    found = distinct_rows(simhash.near_duplicates(docs, width=4, budget=4))
    prints = {}
    for row in docs.collect():
        words = (row["text"] or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[row["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_one_row_of_each_near_duplicate_class_stays(spark):
    texts = [prose(i, 60) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[2]), (3, texts[3]), (None, texts[3]),
            (5, texts[4]), (4, texts[4]), (None, texts[4])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (4, texts[4])]))


def test_contaminated_rows_without_an_id_go(spark, tmp_root):
    asked = "how many stone bridges cross the river between the old market and the harbor"
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    rows = [(None, asked), (None, prose(1, 30)), (2, asked), (2, prose(2, 30))]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), tmp_root)
    assert {r["text"] for r in kept.collect()} == {prose(1, 30), prose(2, 30)}


def test_trie_walk_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)
    rng = random.Random(5)
    base = rng.getrandbits(63)
    prints = {base} | {base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(60)} | {1, 0x0F0F0F0F0F0F0F0F}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    near = prints - {1, 0x0F0F0F0F0F0F0F0F}
    assert {roots.get(p, p) for p in near} == {min(near)} and not {1, 0x0F0F0F0F0F0F0F0F} & set(roots)


def check_passages(docs):
    found = distinct_rows(passages.cut_repeats(docs))
    seen: set = set()
    for i, text in sorted({r["doc_id"]: r["text"] for r in docs.collect()}.items()):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        cut = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        spans = sum(k - 1 not in cut for k in cut)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(data), len(cut), spans)
        assert hashlib.sha256(found[i]["kept"]).digest() == hashlib.sha256(kept).digest()
        seen.update(windows)


def test_repeated_passages_equal_brute_force(docs):
    check_passages(docs)


def test_a_passage_in_every_document_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "COMMON", 3)
    shared, rare = prose(50, 12), prose(51, 12)
    texts = [f"{prose(i, 9)} {shared} {prose(i + 60, 9)} {rare if i % 20 == 0 else ''}" for i in range(60)]
    rows = [*enumerate(texts), (70, f"{shared} {shared}"), (71, None), (72, "short")]
    check_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))


def test_language_of_held_out_texts(spark):
    letters = {"aa": "stonerivclud", "bb": "xyzwqjkvhgfp"}
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang)
            for i in range(80) for lang in letters]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(labelled.filter("doc_id < 60"))
    found = language.identify(labelled.filter("doc_id >= 60"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    odd = language.identify(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model)
    assert {r["lang_pred"] for r in odd.collect()} == {"und"}
    assert {r["lang_pred"] for r in language.identify(labelled, None).collect()} == {"und"}


def test_benchmark_questions_with_other_values(spark):
    asked = "If Anna walks 12 km in 3 hours then how far will Anna walk in 7 hours at that speed"
    same = "So. If Peter walks 20 km in 5 hours then how far will Peter walk in 9 hours at that speed ok"
    other = "So. If Peter walks 20 km in 5 hours then how far will Maria walk in 5 hours at that speed ok"
    texts = spark.createDataFrame([(1, same), (2, other), (3, None), (4, prose(1, 50)), (5, asked)], "doc_id int, text string")
    items = spark.createDataFrame([(7, asked), (8, None), (9, "short")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"], r["n_changed"] > 0) for r in contamination.find_benchmark_items(texts, items).collect()}
    assert found == {(1, 7, True), (5, 7, False)}
    assert contamination.find_benchmark_items(texts.limit(0), items).count() == 0


def test_short_valued_unspaced_and_lower_cased_questions(spark):
    asked = ["Who wrote Hamlet?", "Compute 12 + 7 * 3 - 4", "Which river flows through Paris and Rouen?",
             "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u5ea7\u57ce\u5e02", "Yes"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    texts = [f"{prose(i, 9)} {text.lower()} {prose(i + 9, 9)}" for i, text in enumerate(asked[:3])]
    texts += [f"\u8bf7\u95ee{asked[3]}\u5462", "yes", "Yes, who wrote Macbeth? Compute 12 + 8"]
    found = contamination.find_benchmark_items(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items)
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [(i, i, 1.0) for i in range(5)]


def test_questions_whose_values_coincide(spark):
    asked = "a basket holds {} apples and {} pears so how many more apples than pears are in the basket"
    items = spark.createDataFrame([(1, asked.format(3, 7)), (2, asked.format(5, 5))], "item_id int, text string")
    texts = spark.createDataFrame([(1, asked.format(5, 5)), (2, asked.format(7, 3))], "doc_id int, text string")
    found = contamination.find_benchmark_items(texts, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_licence_notices(spark):
    rows = [(i, f"{prose(i, 40)} {text} {prose(i + 1, 40)}") for i, (_, text) in enumerate(licenses.TEMPLATES)]
    found = licenses.scan_licenses(spark.createDataFrame([*rows, (90, None), (91, prose(5, 90))], "doc_id int, text string"))
    assert {(r["doc_id"], r["template"]) for r in found.collect()} == {(i, i) for i, _ in rows}


def test_near_twins_among_licences_are_told_apart(spark):
    free = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: {}"
    clause = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission.")
    notices = {"GPL-2.0": free.format(";", "", ";", "2"), "GPL-3.0": free.format(":", "", ",", "3"), "AGPL-3.0": free.format(":", "Affero ", ",", "3"),
               "LGPL-2.1": free.format(";", "Lesser ", ";", "2.1"), "LGPL-3.0": free.format(":", "Lesser ", ",", "3"),
               "BSD-2-Clause": bsd.format(prose(1, 20)), "BSD-3-Clause": bsd.format(prose(1, 20) + clause)}
    rows = [(name, f"{prose(3, 50)} {text} {prose(4, 50)}") for name, text in notices.items()]
    found = licenses.scan_licenses(spark.createDataFrame([*rows, ("none", "")], "doc_id string, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(name, name) for name in notices}


def test_mixture_spends_the_budget_by_weight(spark):
    rows = [(i, " ".join(["w"] * 10), "x" if i < 10 else "y") for i in range(110)]
    given = spark.createDataFrame([*rows, (None, None, None)], "doc_id int, text string, source string")
    weights = {"x": 3.0, "y": 1.0}
    found = mixing.mix(given, {"source": given["source"]}, weights, epochs=4).toPandas()
    # x can fill only 400 of its 825 tokens in four epochs; y gets what is left over.
    assert found.groupby("source")["taken"].sum().to_dict() == {"x": 400, "y": 700}
    assert set(found[found["source"] == "x"]["passes"]) == {4}
    assert (found["part"] > 0).sum() <= 2
    assert mixing.mix(given.limit(0), {"source": given["source"]}, weights).count() == 0


def test_url_rules_and_links(spark):
    given = spark.createDataFrame([
        (1, "http://A.org/a", '<a href="http://b.org/">'), (2, "http://b.org/a", '<a href="http://bad.net/">'),
        (3, "http://bad.net/es/1", ""), (4, None, None), (5, "no host", ""), (6, "x://WWW.example.com/en/a?b", ""),
        (7, "http://m.example.com/en/a#b", ""), (8, "http://example.com", "")], "page_id int, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(given).collect()}
    assert found == {
        1: ("a.org", "/a", None, "block"), 2: ("b.org", "/a", None, "block"), 3: ("bad.net", "/es/1", "net/es/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        7: ("m.example.com", "/en/a", "example.com/en/", "block"), 8: ("example.com", "", None, "allow")}


def test_distrust_does_not_depend_on_the_number_of_linking_hosts(spark):
    bad, good = '<a href="http://bad.net/">', "".join(f'<a href="http://good{i}.org/">' for i in range(9))
    rows = [(f"http://h{i}.org/", bad) for i in range(40)]
    rows += [("http://bad.net/es/", ""), ("http://mostly-good.org/", bad + good)]
    found = {r["host"]: r["verdict"] for r in urls.judge_urls(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {**{f"h{i}.org": "block" for i in range(40)}, "bad.net": "block", "mostly-good.org": "allow"}


def test_page_text(spark):
    html = ("<html><head><title>T</title><script>x='<p>'</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>"
            "Buy</div><article><h1>Head</h1><p>One <b>two</b>&amp;\n three<p>Last<aside>No</aside></article><div id=comments>"
            "<p>Nice!</div><footer>(c)</footer>")
    given = spark.createDataFrame([(1, html, "old"), (2, None, None), (3, "", "")], "page_id int, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_text(given).collect()}
    assert found == {1: ("Head\nOne two& three\nLast", 24), 2: ("", 0), 3: ("", 0)}


def test_thin_parts_of_an_unmarked_article_and_formulas_stay():
    links, body = "<div><a href=/x>Share this</a></div>" * 4, prose(1, 30)
    adverts = "<div class=ad>Buy now</div>" * 4
    html = f"<div>Hello guest</div>{links}<h1>Head</h1>{links}<p>{body}</p>{adverts}<p>Short.</p>{adverts}<p>{body}</p>{adverts}<p>The end.</p>"
    assert pages.main_text(html).split("\n") == ["Head", body, "Short.", body, "The end."]
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding=t>x=1</annotation></math>"
    assert pages.main_text(f"<article><p>So {formula} holds.</p></article>") == "So x=1 holds."


def test_archives_round_trip_and_audit(spark, tmp_root):
    given = spark.createDataFrame([(i, f"http://h/{i}", prose(i, 30)) for i in range(40)] + [(None, None, None)],
                                  "page_id int, url string, html string")
    records = archives.page_records(given, per_archive=10)
    archives.write_archive(records, f"{tmp_root}/warc")
    read = [r["body"].decode() for r in archives.read_archive(spark, f"{tmp_root}/warc").collect()]
    assert sorted(read) == sorted(r["html"] or "" for r in given.collect())
    # Damage made up for the test: one record changed, one lost.
    replica = records.filter("page_id IS NULL OR page_id != 25").selectExpr(
        "page_id", "archive", "offset", "IF(page_id = 7, CAST('x' AS BINARY), record) AS record")
    found = {(r["archive"], r["damage"]) for r in archives.audit_replica(records, replica).collect()}
    assert found == {("pages-0", "altered"), ("pages-2", "missing")}
    assert archives.audit_replica(records, records).count() == 0


def test_stored_archives_are_audited_and_quoted_headers_stay_text(spark, tmp_root):
    quote = "See:\r\n\r\nWARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    given = spark.createDataFrame([(i, "http://h/\u00e9", f"{i} {quote} \u00e9") for i in range(30)], "page_id int, url string, html string")
    records = archives.page_records(given, per_archive=10, date="2024-05-01T00:00:00Z")
    archives.write_archive(records, f"{tmp_root}/one")
    # Damage made up for the test: a length that leads nowhere.
    spoiled = records.selectExpr("page_id", "archive", "offset", "IF(page_id = 12, CAST(replace(CAST(record AS STRING), "
                                 "'Content-Length: ', 'Content-Length: 9') AS BINARY), record) AS record")
    archives.write_archive(spoiled, f"{tmp_root}/two")
    one, two = (archives.read_archive(spark, f"{tmp_root}/{name}") for name in ("one", "two"))
    assert {(r["archive"], r["offset"], bytes(r["record"])) for r in one.collect()} == {
        (r["archive"], r["offset"], bytes(r["record"])) for r in records.collect()}
    assert all("WARC-Date: 2024-05-01T00:00:00Z" in r["head"] for r in one.collect())
    assert archives.audit_replica(records, one).count() == 0
    assert {r["archive"] for r in archives.audit_replica(one, two).collect()} == {"pages-1"}


def test_layout_classes_open_blocks_and_long_names_cost_no_article():
    body = prose(2, 40)
    article = f"<article><p>{body}</p></article>"
    assert pages.main_text(f"<div class='overflow-hidden' data-note='a hidden gem'>{article}</div>") == body
    assert pages.main_text(f"<div hidden><p>{prose(3, 30)}</div><div style='display: none'><p>No</div>{article}") == body
    assert pages.main_text("<nav>" + "<div>" * 3_000 + f"Menu</nav>{article}") == body
    assert pages.main_text(f"<div class='{'a_' * 5_000}'>{article}</div>") == body
    assert pages.main_text(f"<div class='left side-bar ad_box'>{prose(4, 30)}</div><div class='Site-Header'>Top</div>{article}") == body


def test_long_notices_and_menus_of_short_lines_are_no_prose(spark):
    notice = ("We use cookies and similar tools to run this site, to see how it is used and to show you content that fits. By going on "
              "you agree to this. You can change cookie settings at any time, and you will find more on how we treat your data, for how "
              "long we keep it and with whom we share it in our privacy policy, which also names your rights.")
    menu = "\n".join(f"{a} {b}" for a in ("About", "Our", "All", "New") for b in ("us", "shops", "jobs", "offers", "news", "brands", "terms", "help"))
    story = "\n".join(f"Part {i}\nThe {i}th day\n{prose(i, 15)}" for i in range(6))
    recipe = f"{prose(1, 50)} Bake each cookie until it is brown. {prose(2, 50)}"
    rows = list(enumerate([notice, menu, story, recipe]))
    found = distinct_rows(quality.quality_rules(spark.createDataFrame(rows, "doc_id int, text string")))
    assert {i: r["kept"] for i, r in found.items()} == {0: False, 1: False, 2: True, 3: True}
    assert not any(r["base_failed"] for r in found.values())


def test_symbols_and_repeated_lines_equal_a_plain_count(docs, spark):
    texts = ["a # b\n \na # b\n|x|\na # b", "$%&<>*\n\n$%&<>*", "one\n one\none"]
    extra = spark.createDataFrame(list(enumerate(texts, 500)), "doc_id int, text string")
    found = distinct_rows(quality.quality_rules(docs.select("doc_id", "text").unionByName(extra)))
    for row in [*docs.collect(), *extra.collect()]:
        lines = [line for line in (row["text"] or "").split("\n") if re.search(WORD_PATTERN, line)]
        symbols = sum(c in "#*$%&|<>" for c in row["text"] or "")
        assert (found[row["doc_id"]]["n_symbols"], found[row["doc_id"]]["n_dup_lines"]) == (symbols, len(lines) - len(set(lines)))


def test_trust_does_not_depend_on_the_number_of_linking_hosts(spark):
    bad, rows = '<a href="http://bad.net/">', [("http://bad.net/es/", "")]
    for name, linking in (("one", 1), ("many", 60)):
        rows += [(f"http://{name}.org/", bad), (f"http://mixed-{name}.org/", bad + '<a href="http://fine.org/">' * 2)]
        rows += [(f"http://{name}{i}.com/", f'<a href="http://{name}.org/"><a href="http://mixed-{name}.org/">') for i in range(linking)]
    found = {r["host"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [found[f"{name}.org"]["verdict"] for name in ("one", "many", "mixed-one", "mixed-many")] == ["block", "block", "allow", "allow"]
    assert abs(found["one.org"]["trust"] - found["many.org"]["trust"]) < 1e-9


def test_branches_of_no_weight_hold_no_budget(spark):
    rows = [(i, "w " * 10, top, leaf) for i, (top, leaf) in enumerate([("a", "x")] * 5 + [("a", "y")] * 50 + [("b", "z")] * 50)]
    given = spark.createDataFrame(rows, "doc_id int, text string, top string, leaf string")
    found = mixing.mix(given, {"top": given["top"], "leaf": given["leaf"]}, {"a/y": 0.0}, share=0.5, epochs=1).toPandas()
    assert found.groupby("leaf")["taken"].sum().to_dict() == {"x": 50, "z": 475}


def test_values_of_a_question_asked_again(spark):
    asked = ["Tom has 3 apples. Tom buys 4 more apples at the market. How many apples does Tom have now?",
             "A tank holds 40 litres of water and a pump moves 40 litres of water an hour into the tank.", "Thank you"]
    texts = ["Mia has 5 apples. Mia buys 9 more apples at the market. How many apples does Mia have now?",
             asked[1].replace("40", "75"), asked[1].replace("40", "10", 1).replace("40", "75"), f"{prose(1, 9)} Thank you {prose(2, 9)}", "thank you!"]
    found = contamination.find_benchmark_items(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                               spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (4, 2)]
