"""Each text operator against a direct version of its definition, on small invented rows with odd ones among them."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import decontamination, jobs, language_model, licences, near_duplicates, packing, personal_data, quality, tokens

# Invented words; none of the texts below is real.
WORDS = [a + b for a in ("ba", "Ce", "do", "fi", "gu", "é", "ñu") for b in ("l", "m,", "n", "r.", "st", "", "x2")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", "\n", "\t "]) for _ in range(n))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "Two words"), (905, "\x00 \x01 🙂 ß"), (None, "no id here at all")]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edited(text: str, seed: int, n: int) -> str:
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(n):
        words[pick.randrange(len(words))] = f"new{seed}"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(texts):
    base = prose(1, 300)
    rows = [(i, prose(i, 80)) for i in range(10, 30)] + [(40 + i, prose(10, 80)) for i in range(4)]
    rows += [(100 + i, edited(base, i, 1 + i % 12)) for i in range(60)] + [(5, base), (6, "Two  words")] + ODD
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(texts(rows)).collect()}
    sets = {}
    for id, text in rows:
        words = split(text)
        sets[id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {id: id for id in sets if id is not None}
    for a, b in itertools.combinations(group, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    assert {k: found[k]["component_id"] for k in group} == group
    assert {k: found[k]["n_shingles"] for k in sets} == {k: len(v) for k, v in sets.items()}
    assert found[None]["kept"] and found[None]["component_id"] is None
    left = near_duplicates.without_near_duplicates(texts(rows))
    assert left.columns == texts(rows).columns
    assert {r[0] for r in left.select("doc_id").collect()} == {None, *group.values()}


def test_no_link_of_a_short_text_is_lost(texts):
    """Thousands of pairs that share just enough of a few shingles, and a shingle that all of them have."""
    pick, rows = random.Random(6), []
    for n in range(2_000):
        size = pick.randint(7, 45)
        words = [f"w{n}x{i}" for i in range(size)]
        if pick.random() < 0.5:
            words[:5] = "all of these begin alike".split()
        shared = size - 4  # shingles; words added at the end make new ones
        more = [f"more{n}x{i}" for i in range(shared // 3)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words + more))]
    found = near_duplicates.near_duplicates(texts(rows)).collect()
    assert all(r["component_id"] == r["doc_id"] - r["doc_id"] % 2 for r in found)


def test_benchmark_passages_equal_a_search_for_every_window(spark, texts):
    items = [(1, prose(50, 40)), (2, prose(51, 14)), (3, "Only FOUR words, here"), (4, None), (5, ""), (6, prose(50, 40))]
    rows = [(i, prose(60 + i, 50)) for i in range(10)] + ODD + [(20, "a only four words here b only four")]
    rows += [(21, prose(1, 30) + items[0][1][20:] + prose(2, 9)), (22, items[1][1]), (22, items[1][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = alphanumeric(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    expected = []
    for id, text in rows:
        words, hits, found = alphanumeric(text), set(), set()
        for window, having in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hits.update(range(i, i + len(window)))
                    found |= having
        expected.append((id, len(words), sorted(hits), sorted(found)))
    key = lambda r: (r[0] is None, r[0] or 0)
    for pass_bytes in (1 << 20, 200):
        got = decontamination.benchmark_passages(texts(rows), benchmark, pass_bytes=pass_bytes).collect()
        assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    clean = [r[0] for r in expected if not r[2] or 20 * len(r[2]) < r[1]]
    left = decontamination.without_contaminated(texts(rows), benchmark).select("doc_id").collect()
    assert len(clean) < len(rows) and sorted((r[0] for r in left), key=str) == sorted(clean, key=str)


def test_packed_pieces_hold_the_tokens_without_gaps(texts, tokenizer_file):
    from tokenizers import Tokenizer

    rows = [(i, prose(i, 5 + 40 * (i % 9))) for i in range(60)] + [r for r in ODD if r[0] is not None]
    rows += [(300, "it's <|endoftext|> A~B don't ... a.b,c 123 İ ﬁ"), (301, "<|ENDOFTEXT|>")]
    rows += [(302, "J\u030cx H\u0331a T\u0308 W\u030a Y\u030a T\u0344 E\u0301")]  # composed only in lower case, but for the last
    got = packing.pack(tokens.token_pieces(texts(rows), tokenizer_file, capacity=64), capacity=64).collect()
    tokenizer, own, bins = Tokenizer.from_file(tokenizer_file), collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64
        own[r["doc_id"]].append((r["piece"], r["start"], ids))
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for id, text in rows:
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(own[id]) == [(i // 64, i, whole[i : i + 64]) for i in range(0, len(whole), 64)]
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= 1.05 * sum(r["length"] for r in got) / 64 + 1


def test_plans_place_every_piece_once():
    pick = random.Random(3)
    for _ in range(100):
        capacity = pick.choice([10, 31, 100])
        counts = {pick.randint(1, capacity): pick.randint(1, 30) for _ in range(pick.randint(0, 40))}
        ranks, bins = collections.defaultdict(list), collections.defaultdict(list)
        for p in packing.plan(counts, capacity):
            for i in range(p.pieces):
                ranks[p.length].append(p.first + i)
                bins[p.sequence + i // p.each].append((p.offset + i % p.each * p.length, p.length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
        for places in bins.values():
            ends = [0, *(a + n for a, n in sorted(places))]
            assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity
            assert sum(3 * n > capacity for _, n in places) <= 2


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    doubled = (int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")[:4] if kind == "ip"), "phone": 9 <= len(digits) <= 15}[kind]


def test_fixed_formats_equal_their_patterns(texts):
    # Made-up addresses and numbers.
    pick = random.Random(8)
    noise = ["".join(pick.choice("ab1.5@-+ ()_4") for _ in range(60)) for _ in range(300)]
    fixed = ["x joe@x.org \x01 é🙂 bob@y.co.uk.", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (644) 555-0100 1.2.3.4.5.6.7.8"]
    long = ["a@" + "b." * 20_000 + "c", "9" * 50_000, "1 " * 30_000, "1.2.3.4 " * 1_000]
    rows = list(enumerate(noise + fixed + long)) + ODD
    for r in personal_data.personal_data(texts(rows)).select("doc_id", "text", "spans").collect():
        expected = sorted(
            (m.start(), n, m.end(), kind)
            for n, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, r["text"] or "")
            if accepted(kind, m[0])
        )
        got = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in PATTERNS]
        assert got == [(kind, a, b) for a, _, b, kind in expected]


def test_learned_spans_and_redaction(texts):
    # Made-up credentials, and digests that only look like them.
    pick = random.Random(9)
    hexes = ["".join(pick.choice("0123456789abcdef") for _ in range(24)) for _ in range(80)]
    rows = [(i, f"set password={h} now") for i, h in enumerate(hexes[:40])]
    rows += [(40 + i, f"see commit {h} there") for i, h in enumerate(hexes[40:])] + [(99, "mail ann@x.org"), (98, None)]
    clean = {r[0]: r[1] for r in personal_data.without_personal_data(texts(rows)).select("doc_id", "text").collect()}
    assert all(clean[i] == "set password=<secret> now" for i in range(40))
    assert all(clean[i] == rows[i][1] for i in range(40, 80))
    assert clean[99] == "mail <email>" and clean[98] is None


def test_a_text_of_very_many_spans_is_searched_and_redacted_in_proportion_to_its_length(texts):
    # Made-up addresses, people and a log that repeats them.
    line = "10.0.{0}.{1} Maria Lopez wrote to u{1}@x.org\n"
    log = "".join(line.format(i % 250, i % 199) for i in range(50_000))
    row = personal_data.personal_data(texts([(1, log)])).first()
    fixed = [(s["start"], s["end"]) for s in row["spans"] if s["kind"] in ("ip", "email")]
    either = re.compile(rf"{PATTERNS['ip']}|{PATTERNS['email']}")
    assert fixed == [m.span() for m in either.finditer(log)]
    clean = personal_data.without_personal_data(texts([(1, log)])).first()["text"]
    assert clean.count("<ip>") == clean.count("<email>") == 50_000
    without = re.sub("<person>", "Maria Lopez", clean)
    assert without == "<ip> Maria Lopez wrote to <email>\n" * 50_000


def test_each_kind_of_learned_span_has_a_model_of_its_own(texts):
    # Made-up people and keys: names are introduced, keys are not, so what tells one apart says nothing of the other.
    pick = random.Random(4)
    key = lambda: "".join(pick.choice("abcdef0123456789") for _ in range(20))
    names = [(i, f"it was signed {pick.choice(['Anna', 'Olga', 'Peter'])} Smith today") for i in range(60)]
    titles = [(100 + i, f"it ends. {pick.choice(['Green', 'Old', 'New'])} Park is open") for i in range(60)]
    keys = [(200 + i, f"see commit {key()} there") for i in range(60)] + [(300 + i, f"token={key()}") for i in range(60)]
    found = personal_data.personal_data(texts(names + titles + keys)).select("doc_id", "spans").collect()
    # A key can hold a valid card number by chance.
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"] if s["kind"] != "card"] for r in found}
    assert all(kinds[i] == ["person"] for i, _ in names) and not any(kinds[i] for i, _ in titles)
    assert all(kinds[i] == ([] if i < 300 else ["secret"]) for i, _ in keys)


def test_quality_counts_equal_their_definition_and_the_model_holds_out(spark, texts):
    rows = [(i, prose(i, 60)) for i in range(200)] + [(200 + i, prose(i, 60).replace(" ", " ## ")) for i in range(200)]
    rows += [(500, "a b c d e f a b c d e g\n x\nx\n x\n\n \n \n"), (501, "A b c d e a b c d e a b c d e")] + ODD
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    found = quality.quality(texts(rows), quality.train(texts(rows), labels)).collect()
    by_id = dict(rows)
    for r in found:
        text = by_id[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(twice))
        assert tuple(r[c] for c in quality.COUNTS) == expected
    held_out = [r["fit"] == (r["doc_id"] < 200) for r in found if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 2]
    assert np.mean(held_out) > 0.95
    assert quality.train(texts(rows), labels.filter("quality = 1")) is None


def test_scores_equal_the_recursion_over_shorter_histories_in_any_number_of_blocks(texts):
    rows = [(i, prose(i, 30)) for i in range(40)] + [(60 + i, prose(i % 3, 9)) for i in range(9)]
    rows += [r for r in ODD if r[0] is not None]
    runs = collections.Counter()
    read = {id: [*split(text), None] for id, text in rows}
    for id, words in read.items():
        if id % 4:
            runs.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    known = [run[0] for run in runs if len(run) == 1]
    total = sum(runs[w,] for w in known)

    def likelihood(history, word):
        if not history:
            return (runs[word,] + 0.1) / (total + 0.1 * (len(known) + 1))
        return (runs[*history, word] + 3 * likelihood(history[1:], word)) / (runs[history] + 3)

    states = [(), *(run for run in runs if len(run) < 3 and run[-1] is not None)]
    for history in states[:: max(1, len(states) // 50)]:
        assert math.isclose(sum(likelihood(history, w) for w in [*known, "never read"]), 1)
    for block_bytes in (500, 1 << 20):
        found = language_model.text_scores(texts(rows), F.expr("doc_id % 4 <> 0"), weight=3.0, block_bytes=block_bytes)
        for r in found.collect():
            words = read[r["doc_id"]]
            score = sum(math.log10(likelihood(tuple(words[max(0, i - 2) : i]), w)) for i, w in enumerate(words))
            assert math.isclose(r["base_score"], sum(math.log10(likelihood((), w)) for w in words))
            assert math.isclose(r["score"], score)
            assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in known for w in words))
            assert r["train_tokens"] == total


def test_suffix_automaton_gives_matching_statistics():
    pick = random.Random(5)
    run = lambda n, letters="abcd": [pick.choice(letters).encode() for _ in range(n)]
    for _ in range(200):
        notices, phrases = [run(pick.randint(1, 12)) for _ in range(3)], [run(pick.randint(1, 3)) for _ in range(2)]
        joined = [b" ".join(x).decode() for x in notices]
        automaton = licences.SuffixAutomaton({"x": joined}, {b" ".join(p).decode(): str(n) for n, p in enumerate(phrases)})
        known = {tuple(x[i:j]) for x in notices + phrases for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        words = run(30, "abcde")
        longest = [max(k for k in range(i + 1) if not k or tuple(words[i - k : i]) in known) for i in range(31)] + [0]
        _, found = automaton.read(words, 1)
        assert [f[:2] for f in found] == [(i, longest[i]) for i in range(1, 31) if longest[i] and longest[i + 1] != longest[i] + 1]


def test_licence_notices_survive_small_changes(texts):
    mit = licences.NOTICES["mit"][0]
    changed = mit.replace("the Software without restriction", "the Work without any restriction").replace("merge, ", "")
    rows = [(1, f"{prose(1, 20)} {changed} {prose(2, 20)}"), (2, "Now CC-BY, all Rights reserved."), (3, prose(3, 50))] + ODD
    found = {r["doc_id"]: r for r in licences.licence_notices(texts(rows)).collect()}
    [notice] = found[1]["notices"]
    assert notice["label"] == "mit" and notice["covered"] > 0.85
    assert [tuple(p) for p in found[2]["places"]] == [(1, "cc-by"), (3, "reserved")]
    assert not found[3]["notices"] and not found[900]["places"]


def test_each_licence_is_told_from_its_relatives(texts):
    creative = "This work is licensed under a Creative Commons {} International License"
    gnu = licences.NOTICES["gpl"][0]
    rows = [
        (creative.format("Attribution 4.0"), {"cc-by"}),
        (creative.format("Attribution-ShareAlike 4.0"), {"cc-by-sa"}),
        (creative.format("Attribution-NonCommercial 4.0"), {"cc-by-nc"}),
        (creative.format("Attribution-NonCommercial-NoDerivatives 4.0"), {"cc-by-nc-nd"}),
        ("Text under CC BY-SA, pictures under CC BY.", {"cc-by-sa"}),
        (gnu, {"gpl"}),
        (gnu.replace("GNU", "GNU Lesser"), {"lgpl"}),
        (gnu.replace("GNU", "GNU Affero"), {"agpl"}),
        ("This is free and unencumbered software released into the public domain.", {"unlicense"}),
        ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", {"apache-2.0", "mit"}),
    ]
    found = licences.licence_notices(texts([(i, text) for i, (text, _) in enumerate(rows)])).collect()
    assert {r["doc_id"]: {n["label"] for n in r["notices"]} for r in found} == {i: own for i, (_, own) in enumerate(rows)}


def test_licence_labels_keep_every_phrase(spark, tmp_path):
    """Places and labels against a search for each phrase; labels of notices come on top."""
    pick = random.Random(12)
    words = "CC by by-NC General public, license! all rights reserved é x2 \n".split(" ")
    rows = [(i, " ".join(pick.choices(words, k=pick.randrange(60)))) for i in range(300)] + ODD
    rows += [(400, "CC BY-NC 4.0"), (401, "GNU Lesser General Public License"), (402, licences.NOTICES["mit"][0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    text_of, labels_of = dict(rows), {400: "cc-by,cc-by-nc", 401: "gpl,lgpl", 402: "mit"}
    for r in jobs.licence_labels(spark, str(tmp_path)).collect():
        own = alphanumeric(text_of[r["doc_id"]])
        places = [
            (i, label)
            for phrase, label in licences.PHRASES.items()
            for i in range(len(own))
            if own[i : i + len(phrase.split())] == phrase.split()
        ]
        base = {label for _, label in places}
        starts = [i for i, _ in places] or [None]
        assert (r["n_words"], r["n_base"]) == (len(own), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts), max(starts))
        assert r["base_labels"] == ",".join(sorted(base))
        assert base <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
        assert r["labels"] == labels_of.get(r["doc_id"], r["labels"])


def test_empty_tables_give_empty_results(spark, texts, tokenizer_file):
    none = texts([(1, "x")]).filter("doc_id > 1")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.benchmark_passages(none, items).count() == 0
    assert decontamination.benchmark_passages(texts([(1, "a b c")]), items.limit(0)).first()["hits"] == []
    assert packing.pack(tokens.token_pieces(none, tokenizer_file)).count() == 0
    assert personal_data.personal_data(none).count() == 0
    assert language_model.text_scores(none, F.lit(True)).count() == 0
    assert licences.licence_notices(none).count() == 0
