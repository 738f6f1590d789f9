"""Address rules, languages, conversations and the whole pipeline on small invented rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marquee.llm import chats, languages, url_rules

RULES = [("block", "net/"), ("allow", "a.net/en/"), ("block", "a.net/en/x"), ("allow", "org/fr/")]


def test_the_longest_rule_decides(spark):
    urls = [
        "http://a.net/en/1", "http://A.NET/en/xy?q", "https://b.a.net/en", "http://anet/en/", "http://net", "http://net/",
        "x://w.org/fr/#a", "x://org/FR/", "no address", "", None, "http://c.net?u=http://w.org/fr/", "http://c.net/", "http://c.net/",
    ]  # made-up addresses
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, best string")
    found = url_rules.judged_urls(pages, url_rules.rule_table(spark, RULES)).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = (re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "") or re.match("()()", "")).groups()
        host = host.lower()
        fits = [(len(rule), rule, verdict) for verdict, rule in RULES for own, _, rest in [rule.partition("/")]
                if (host == own or host.endswith("." + own)) and path.startswith("/" + rest)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_snapshots_and_copies_of_conversations_go(spark):
    # Made-up chat turns.
    turns = [(i, t, "user" if t % 2 == 0 else "bot", f"turn {t}") for i, n in ((1, 2), (2, 5), (3, 5), (4, 1)) for t in range(n)]
    turns += [(5, t, "user", f"long {t}") for t in range(700)] + [(6, t, "user", f"long {t}") for t in range(300)]
    turns += [(7, None, None, None), (8, 0, "user", "a <|im_end|> b"), (8, 0, "user", "a <|im_end|> b"), (None, 0, "user", "x")]
    found = chats.rendered_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    text = {}
    for r in found.orderBy("conv_id", "part").collect():
        text[r["conv_id"]] = text.get(r["conv_id"], "") + r["text"]
    assert sorted(text) == [2, 5, 7, 8]
    assert text[5] == "".join(f"<|im_start|>user\nlong {t}<|im_end|>\n" for t in range(700))
    assert text[8] == "<|im_start|>user\na < |im_end|> b<|im_end|>\n"


def test_languages_of_held_out_texts_and_weak_ones(spark):
    sounds = {"en": ["the", "ing", "sh", "wh"], "de": ["sch", "ung", "ei", "pf"]}  # invented words
    pick = random.Random(4)
    text = lambda name, n: " ".join("".join(pick.choices(sounds[name], k=2)) for _ in range(n))
    known = [(i, text(name, 40), name) for i, name in enumerate(["en", "de"] * 100)]
    model = languages.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = [(i, text(name, 30), "", f"www.{name}.org", name) for i, name in enumerate(["en", "de"] * 50)]
    rows += [(900, "x", "de", "a.de.org", "de"), (901, "x", "", "www.en.org", "en"), (902, "", "en", None, None), (903, None, None, None, None)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, truth string")
    found = languages.identified(rows, model, keys=["doc_id", "truth"]).collect()
    assert len(found) == 104
    wrong = [r for r in found if r["language"] != r["truth"] and r["doc_id"] != 900]
    assert not wrong


def test_rare_languages_keep_their_name(spark):
    pick = random.Random(5)
    sounds = {"en": ["the", "ing", "sh", "wh"], "fi": ["yk", "ää", "tt", "uo"]}  # invented words
    text = lambda name, n: " ".join("".join(pick.choices(sounds[name], k=2)) for _ in range(n))
    known = [(i, text(name, 40), name) for i, name in enumerate(["en"] * 600 + ["fi"] * 3)]
    model = languages.train(spark.createDataFrame(known, "doc_id long, text string, lang string"), sample=200)
    rows = [(i, text(name, 40), name, "a.org", name) for i, name in enumerate(["en"] * 40 + ["fi"] * 2)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, truth string")
    found = languages.identified(rows, model, keys=["doc_id", "truth"]).collect()
    assert len(found) == 42 and all(r["language"] == r["text_language"] == r["truth"] and r["fits"] for r in found)


def test_only_texts_unlike_all_labelled_ones_are_dropped(spark):
    import corpus_pipeline

    pick = random.Random(7)
    text = lambda sounds, n: " ".join("".join(pick.choices(sounds, k=2)) for _ in range(n))
    docs = [(i, text(["the", "ing", "sh", "wh"], 40), "en", "s") for i in range(60)]  # invented words
    # Made-up gibberish, and words of a language without labels, both declared as English.
    docs += [(100, "".join(pick.choices("bcdfgjkmpqvxz  ", k=300)), "en", "s"), (101, text(["дом", "ля", "ку"], 40), "en", "s")]
    docs += [(102, "12 !", "en", "s"), (103, "the", None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    kept = lambda rows: {r["doc_id"] for r in corpus_pipeline.known_language(spark, rows, "").collect()}
    assert kept(docs) == {*range(60), 103}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(60), 100, 101, 102, 103}


def test_the_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    pick = random.Random(6)
    words = lambda n: " ".join("".join(pick.choices(["ba", "do", "fi", "ru", "st"], k=3)) for _ in range(n))
    item = words(30)
    docs = [(i, words(60), "en", "s", 1) for i in range(30)]
    docs += [(100, docs[0][1], "en", "s", 1), (101, f"{words(20)} {item}", "en", "s", 1), (102, None, "en", "s", None)]
    docs += [(103, f"{words(50)} joe@x.org", "en", "s", 1)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    clashing = {name: F.lit("x") for name in ("id", "language", "label_id", "dropped_id", "spans_found", "text_searched")}
    spark.createDataFrame(docs, kinds).withColumns(clashing).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == {*range(30), 103}
