"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import contextlib
import glob
import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (decontaminate, language, licenses, line_templates, near_duplicates, packing, quality, queries,
                            token_files, tokens, transcripts)
from marketlens.llm.components import connected_components
from marketlens.llm.fixity import archive_records, audit, merkle_tree
from marketlens.llm.tokens import encoder, word_tokenizer_path
from marketlens.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n long, line string, words string"
PROSE = "the quick brown fox jumps over a lazy dog while seven calm owls watch from old trees near that river bank today"


def documents(spark, texts):
    """Rows with null labels and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, None, None, "k", 1, "l", "w") for i, t in texts], SCHEMA)


# Made-up texts: null, empty, blank, one word, signs only, repeated rows and ids, ties, one very long text.
ODD = [(0, None), (1, ""), (2, " \n\t "), (3, "word"), (4, "### 123 !!"), (5, PROSE), (5, PROSE), (6, PROSE), (None, PROSE),
       (7, "Σίσυφος ÉCOLE naïve İstanbul x 漢字 🙂"), (8, (PROSE + "\n") * 4000), (9, "a b c d e f")]


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def docs(spark, sf_dir):
    return {r.doc_id: r for r in read_table(spark, sf_dir, "documents").collect()}


def true_ids(text):
    return np.asarray(encoder(word_tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def test_token_files_round_trip(spark, sf_dir, docs):
    found = sorted(rows(queries.token_file_index(spark, sf_dir)), key=lambda r: r["doc_id"])
    start = 0
    assert [r["doc_id"] for r in found] == sorted(docs)
    for r in found:
        ids = true_ids(docs[r["doc_id"]].text)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_odd_rows(spark, tmp_path):
    for name, data in (("odd", ODD), ("none", [])):
        token_files.write_token_files(documents(spark, data), word_tokenizer_path(), str(tmp_path / name), segment_ids=50)
        found = sorted(rows(token_files.read_token_files(spark, str(tmp_path / name))), key=lambda r: r["start"])
        texts = sorted(data, key=lambda r: -1 if r[0] is None else r[0])
        assert [(r["doc_id"], bytes(r["ids"])) for r in found] == [(i, true_ids(t).tobytes()) for i, t in texts]
        for wanted in ([5, 8, 404], [0], []):
            own = rows(token_files.token_ids_of(spark, str(tmp_path / name), wanted))
            assert sorted((r["doc_id"], bytes(r["ids"])) for r in own) == sorted((i, true_ids(t).tobytes()) for i, t in data if i in wanted)


def test_elias_fano_select():
    rng = np.random.default_rng(1)
    for ends in (np.cumsum(rng.integers(0, 5000, 300)), np.cumsum(rng.pareto(0.5, 2000).astype(np.int64) % 10**9), np.zeros(3, np.int64), np.array([7]), np.arange(1, 70), np.array([0, 1 << 40])):
        low_bits, low, high = token_files.elias_fano(ends)
        assert token_files.select_all(low_bits, low, high, len(ends)).tolist() == ends.tolist()
        directory = token_files.directory_of(high)
        assert [token_files.select(low_bits, low, high, directory, i) for i in range(len(ends))] == ends.tolist()


def check_packing(found, texts, capacity):
    pieces, places = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    for doc, own in pieces.items():
        ids = true_ids(texts[doc])
        own.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), capacity))
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + capacity].tobytes()) for r in own)
    # Best-fit decreasing, one piece at a time.
    gaps = []
    for length in sorted((r["length"] for r in found), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    assert len(places) == len(gaps)


def test_packing(spark, sf_dir, docs):
    found = rows(queries.packed_sequences(spark, sf_dir))
    assert {r["doc_id"] for r in found} == set(docs)
    check_packing(found, {i: r.text for i, r in docs.items()}, 4096)


def test_packing_of_odd_rows(spark):
    data = [r for r in ODD if r[0] is not None and r != (5, PROSE)] + [(5, PROSE)]
    check_packing(rows(packing.pack(packing.token_pieces(documents(spark, data), word_tokenizer_path(), 64), 64)), dict(data), 64)
    assert packing.pack(packing.token_pieces(documents(spark, ODD), word_tokenizer_path())).where("doc_id = 5").count() == 2
    assert packing.pack(packing.token_pieces(documents(spark, []), word_tokenizer_path())).count() == 0


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    holders, parent = defaultdict(list), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    common = Counter()
    for i in sorted(sets):
        for s in sets[i]:
            common.update((j, i) for j in holders[s])
            holders[s].append(i)
    for (i, j), n in common.items():
        if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates(spark, sf_dir, docs):
    found = rows(queries.duplicate_documents(spark, sf_dir))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components({i: r.text for i, r in docs.items()})
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicate_chains_and_odd_rows(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [(100 + k, " ".join(words[4 * k:4 * k + 80])) for k in range(25)]  # each close to the next ones only
    data = [r for r in ODD if r[0] is not None and r != (5, PROSE)] + [(5, PROSE)] + chain
    found = rows(near_duplicates.near_duplicates(documents(spark, data)))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(dict(data))
    odd = near_duplicates.near_duplicates(documents(spark, ODD))
    assert odd.count() == len(ODD) and [r.kept for r in odd.where("doc_id IS NULL").collect()] == [True]
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_quality_counts_and_verdict(spark, sf_dir, docs):
    found = {r["doc_id"]: r for r in rows(queries.document_quality(spark, sf_dir))}
    assert set(found) == set(docs)
    check_counts(found, {i: r.text for i, r in docs.items()})
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_dir, "labels").collect()}
    kept = [found[i]["kept"] for i, q in labels.items() if q == 1 and i in found and not found[i]["base_failed"]]
    assert np.mean(kept) > 0.98


def check_counts(found, texts):
    for i, text in texts.items():
        text = text or ""
        words, r = WORD.findall(text), found[i]
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + s for k, t in enumerate(zip(words, words[1:], words[2:])) if threes[t] > 1 for s in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, i
        if "base_failed" in r:
            assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_quality_of_odd_rows(spark):
    counts = quality.document_counts(documents(spark, ODD))
    check_counts({r["doc_id"]: r for r in rows(counts)}, dict(ODD))
    assert quality.fit_quality(counts, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert quality.quality_rules(counts, None).count() == len(ODD)


def test_trees_are_monotonic():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 2))
    truth = x[:, 0] + 0.3 * np.sin(9 * x[:, 1])
    y = (truth + 0.2 * rng.normal(size=3000) < 0.6).astype(float)
    model = quality.fit_trees(x, y, [-1, 0])
    assert np.mean((model.score(x) > 0.5) == y) > np.mean((truth < 0.6) == y) - 0.01
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4)])
    assert (np.diff(model.score(line)) <= 1e-12).all()


GAP = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def check_licenses(found, texts):
    for r in found:
        words = GAP.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r["doc_id"]] or ""))
        places = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for p, label in licenses.PHRASES.items()}
        every = sorted(i for own in places.values() for i in own)
        base = sorted(label for label, own in places.items() if own)
        assert (r["n_words"], r["n_base"]) == (len(words), len(every))
        assert (r["first_word"], r["last_word"]) == ((every[0], every[-1]) if every else (None, None))
        assert r["base_labels"] == ",".join(base) and set(base) <= set(r["labels"].split(",")) | set()
        more = set()
        lines = [GAP.findall(line) for line in (texts[r["doc_id"]] or "").lower().split("\n")]
        longest = max(len(GAP.findall(notice.lower())) for _, notice in licenses.NOTICES)
        lines = [line for line in lines if line]
        for i, line in enumerate(lines):
            own = {*line, *[w for after in lines[i + 1:i + 1 + longest] for w in after][:longest]}
            for label, notice in licenses.NOTICES:
                wanted = set(GAP.findall(notice.lower()))
                if len(own & wanted) >= 0.8 * len(wanted):
                    more.add(label)
        assert r["labels"] == ",".join(sorted(set(base) | more))


def test_licenses(spark, sf_dir, docs):
    found = rows(queries.document_licenses(spark, sf_dir))
    assert {r["doc_id"] for r in found} == set(docs)
    assert any(r["labels"] != r["base_labels"] for r in found)
    check_licenses(found, {i: r.text for i, r in docs.items()})


def test_licenses_of_odd_rows(spark):
    extra = [(20, "CC BY-NC cc by nc. Under the MIT License; under the mit licenses"), (21, "x cc by nc"),
             (22, "Apache License, Version 2.0\nApache License, Version 20")]
    found = rows(licenses.scan_licenses(documents(spark, ODD + extra)))
    assert len(found) == len(ODD) + 3
    check_licenses(found, dict(ODD + extra))
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_wrapped_license_notices(spark):
    data = [(k, "\n".join(f" * {line}" for line in textwrap.wrap("Copyright of the authors. " + notice, width)))
            for k, (width, (_, notice)) in enumerate((w, n) for w in (20, 50, 75) for n in licenses.NOTICES)]
    found = {r["doc_id"]: r["labels"].split(",") for r in rows(licenses.scan_licenses(documents(spark, data)))}
    assert all(licenses.NOTICES[k % len(licenses.NOTICES)][0] in found[k] for k, _ in data)


def test_language_accuracy(spark, sf_dir, docs):
    found = rows(queries.document_languages(spark, sf_dir))
    held = [r for r in found if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    assert np.mean([r["lang_pred"] == docs[r["doc_id"]].lang for r in held]) > 0.98
    assert np.mean([r["rejected"] for r in found]) < 0.005


def test_unlearned_languages_are_rejected(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").cache()
    for left_out in ("fr", "de", "es", "en"):
        model = language.fit_language_model(docs.where(F.col("lang") != left_out).where("doc_id % 4 <> 0"))
        found = language.identify_language(docs.where(f"lang = '{left_out}' OR doc_id % 4 = 0"), model)
        share = {r.new: r.share for r in found.groupBy((F.col("lang") == left_out).alias("new")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
        assert share[True] > 0.97 and share[False] < 0.01, (left_out, share)
    docs.unpersist()


def test_language_sample_holds_each_text_once(spark):
    texts = [(f"{a} {b} {a}{b} {b}{a}", "en") for a in ("sun", "moon", "rain", "wind", "snow") for b in ("hill", "lake", "road", "tree")]
    known = spark.createDataFrame(texts, "text string, lang string")
    first = known.orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(300)).drop("id")
    model = language.fit_language_model(known.union(copies), per_language=10)
    assert len({tuple(c) for c in model.centroids.round(4).tolist()}) == 3


def test_language_of_odd_rows(spark):
    none = language.fit_language_model(documents(spark, ODD))
    assert {r.lang_pred for r in language.identify_language(documents(spark, ODD), none).collect()} == {"und"}
    known = spark.createDataFrame([(PROSE, "en"), ("der schnelle braune Fuchs springt über den faulen Hund", "de")], "text string, lang string")
    found = rows(language.identify_language(documents(spark, ODD), language.fit_language_model(known)))
    assert [r["lang_pred"] for r in found if r["doc_id"] in (0, 1, 2, 4)] == ["und"] * 4
    assert [r["lang_pred"] for r in found if r["doc_id"] == 5] == ["en", "en"] and len(found) == len(ODD)


def test_recurring_lines(spark):
    body = lambda i: f"Document {i} tells its own story {'abcdefghij'[i]} in words that no other has {i * 7}"
    notice = "Visit page {} for more news about our daily offers and terms"  # made-up boilerplate
    data = [(i, f"{body(i)} alpha{'abcdefghij'[i]}\n{notice.format(i)}") for i in range(3)]
    data = [(30 + i, t) for i, t in data]
    long = " ".join(f"passage{'abcdefghijkl'[k % 12]}{'mnopq'[k // 12]}" for k in range(55))
    data += [(10, f"first own line of ten words to keep here\n{long}"), (11, f"{long}\nanother text that stands alone in this place")]
    copies = [(20 + k, "one line of a whole copied text here\nand a second line of the same copied text") for k in range(4)]
    found = {r["doc_id"]: r for r in rows(line_templates.drop_recurring_lines(documents(spark, data + copies + ODD)))}
    assert notice.format(0) in found[30]["text"] and notice.format(1) not in found[31]["text"]
    assert long in found[10]["text"] and found[11]["text"] == "another text that stands alone in this place"
    assert all(found[i]["text"] == t for i, t in copies)
    assert all(found[i]["text"] == t for i, t in ODD if i in (0, 1, 2, 3, 4, 7, 8, 9))
    assert line_templates.drop_recurring_lines(documents(spark, [])).count() == 0


def test_recurring_lines_of_pages_that_are_mostly_boilerplate(spark):
    # Made-up pages: a shared header and footer around a few words of their own.
    head, foot = "Home News Sports Weather Contact and more pages", "All content belongs to the owners of this site"
    data = [(i, f"{head}\n{'abcdef'[i] * 3} {'ghijkl'[i] * 4} story {'mnopqr'[i] * 5} {'stuvwx'[i] * 2} here today {'yzabcd'[i] * 6}\n{foot}") for i in range(6)]
    found = {r["doc_id"]: r["text"] for r in rows(line_templates.drop_recurring_lines(documents(spark, data)))}
    assert found == {i: t if i == 0 else t.split("\n")[1] for i, t in data}


def test_recurring_lines_of_few_words(spark):
    # Made-up pages: a footer of three words in twelve documents, a heading in four, one number in all.
    data = [(100 + i, f"{'Intro' if i < 4 else 'x' * (i + 1)}\n{'abcdefghijkl'[i] * 7} stands only here\n{i + 5000}\nAll rights reserved.") for i in range(12)]
    found = {r["doc_id"]: r["text"] for r in rows(line_templates.drop_recurring_lines(documents(spark, data)))}
    assert found == {i: t if i == 100 else t.removesuffix("\nAll rights reserved.") for i, t in data}


def brute_recurring(texts):
    """Lines to drop by comparing, within each leaf, every line with all others that differ in up to two blocks of positions."""
    leaves, words = defaultdict(lambda: defaultdict(set)), {}
    lines = {}
    for doc, text in texts.items():
        for k, line in enumerate((text or "").split("\n")):
            tokens = line.split()
            fielded = ["<*>" if re.search("[0-9]", t) else t for t in tokens]
            tokens = tuple(tokens if set(fielded) == {"<*>"} else fielded)
            if tokens:
                leaves[len(tokens), tokens[:2]][tokens].add(doc)
                lines[doc, k] = tokens
        words[doc] = sum(map(len, {t for (d, _), t in lines.items() if d == doc}))
    edges = lambda n: [n * b // 8 for b in range(9)]
    first = {}
    for (n, _), held in leaves.items():
        if len(set().union(*held.values())) < 2:
            continue
        templates = defaultdict(lambda: [set(), 0, set()])
        parts = [range(i, j) for i, j in zip(edges(n), edges(n)[1:])]
        for tokens, docs in held.items():
            for open_ in [(), *((b,) for b in range(8)), *((a, b) for a in range(8) for b in range(a))]:
                left = {i for b in open_ for i in parts[b]}
                if all(len(parts[b]) for b in open_) and 100 * (n - len(left)) >= 70 * n:
                    t = templates[open_, tuple(None if i in left else w for i, w in enumerate(tokens))]
                    t[0] |= docs
                    t[1] = max(t[1], sum(w != "<*>" for w in tokens) - len(left))
                    t[2].add((tokens, len(left) - n))
        for docs, fixed, members in templates.values():
            if len(docs) >= (10 if fixed < 5 else 2 if fixed > 50 else 3):
                for tokens, same in members:
                    first[tokens] = min(first.get(tokens, (min(docs), 0)), (min(docs), same))
    dropped, shared = defaultdict(set), defaultdict(set)
    for (doc, k), tokens in lines.items():
        if first.get(tokens, (doc,))[0] != doc:
            dropped[doc].add(k)
            shared[doc, first[tokens][0]].add((k, tokens))
    for (doc, other), own in shared.items():
        common = -sum(first[t][1] for t in {t for _, t in own})
        if len(own) > 1 and 100 * common >= 75 * (words[doc] + words[other] - common):
            dropped.pop(doc, None)
    return {doc: "\n".join(x for k, x in enumerate((text or "").split("\n")) if k not in dropped[doc]) if dropped.get(doc) else text
            for doc, text in texts.items()}


def test_recurring_lines_by_brute_force(spark, sf_dir, docs):
    texts = {i: r.text for i, r in docs.items()}
    found = {r["doc_id"]: r["text"] for r in rows(queries.document_lines(spark, sf_dir))}
    expected = brute_recurring(texts)
    assert [i for i in texts if found[i] != expected[i]] == [] and sum(found[i] != texts[i] for i in texts) > 50


def test_recurring_lines_in_which_names_change(spark):
    # Made-up bylines; the last lines share only some words.
    names = ["Anna", "Bo", "Carla", "Dov", "Ewa", "Finn", "Gita", "Hugo", "Ines", "Jan", "Kim", "Lea"]
    own = lambda i: f"{'abcdefghijkl'[i] * 6} stands only here"
    data = [(i, f"{own(i)}\nPosted by {name} in the sports section of this site") for i, name in enumerate(names)]
    data += [(50 + i, f"{own(i)}x\nPosted by {' '.join(x * (i + 3) for x in 'mnop')} of this site") for i in range(6)]
    found = {r["doc_id"]: r["text"] for r in rows(line_templates.drop_recurring_lines(documents(spark, data)))}
    assert found == {i: t if i == 0 or i >= 50 else own(i) for i, t in data}


def test_benchmark_leaks(spark, sf_dir, docs):
    items = {r.item_id: r.text for r in read_table(spark, sf_dir, "benchmark").collect()}
    plain = lambda t: " " + " ".join(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower())) + " "
    whole = {i: plain(r.text) for i, r in docs.items()}
    expected = {(d, i) for i, t in items.items() for d, text in whole.items() if plain(t) in text}
    found = {(r["doc_id"], r["item_id"]) for r in rows(queries.benchmark_leaks(spark, sf_dir))}
    assert expected and expected <= found and len(found) <= len(expected) * 1.02 + 1


def test_reworded_leaks_and_odd_rows(spark, sf_dir):
    items = [r for r in read_table(spark, sf_dir, "benchmark").orderBy("item_id").collect()]
    reworded = [(100 + k, PROSE + " " + " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(r.text.split())) + " " + PROSE)
                for k, r in enumerate(items)]
    bench = spark.createDataFrame([(r.item_id, r.text) for r in items] + [(900, None), (901, ""), (902, "...")], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, reworded + ODD), bench)
    leaks = {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()}
    assert np.mean([items[k].item_id in leaks[100 + k] for k in range(len(items))]) > 0.95
    assert all(not leaks[i] for i, _ in ODD)
    assert decontaminate.find_leaks(documents(spark, ODD), bench.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontaminate.find_leaks(documents(spark, []), bench).count() == 0


def test_leaks_of_any_length(spark):
    # Made-up items and texts of the same random words.
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 3000, n))
    items = [(k, text([5, 10, 30, 400][k % 4])) for k in range(600)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, [(k, f"{text(37)} {t} {text(40)}") for k, t in items]), bench)
    assert [r.doc_id for r in found.collect() if [x.item_id for x in r.leaks] != [r.doc_id]] == []


def test_fixity_audit(spark, sf_dir):
    ours = archive_records(read_table(spark, sf_dir, "pages"), 1 << 17).cache()
    tree = merkle_tree(ours)
    assert audit(tree, merkle_tree(ours)).count() == 0
    # One record in 23 is removed, one in 19 overwritten and one in 29 added, to stand for damage.
    lost, changed, added = "file * 7 + offset % 23 = 5", "(file + offset) % 19 = 4", "(file + offset) % 29 = 3"
    theirs = ours.where(f"NOT ({lost})").selectExpr("page_id", "file", "offset", "length", f"IF({changed}, concat('damaged', record), record) AS record")
    theirs = theirs.union(ours.where(added).selectExpr("page_id", "file", "offset + 1", "length", "record"))
    held = [{(r.file, r.offset): (r.page_id, r.record) for r in x.collect()} for x in (ours, theirs)]
    expected = {(*k, held[0].get(k, held[1].get(k))[0], "missing" if k not in held[1] else "surplus" if k not in held[0] else "altered")
                for k in held[0].keys() | held[1].keys() if held[0].get(k) != held[1].get(k)}
    found = lambda x: {(r.file, r.offset, r.page_id, r.status) for r in x.collect()}
    assert found(audit(tree, merkle_tree(theirs))) == expected and {e[3] for e in expected} == {"missing", "surplus", "altered"}
    turned = {"missing": "surplus", "surplus": "missing", "altered": "altered"}
    assert found(audit(merkle_tree(theirs), tree)) == {(*e[:3], turned[e[3]]) for e in expected}
    ours.unpersist()


def test_archives_built_apart_are_equal(spark, sf_dir):
    pages = read_table(spark, sf_dir, "pages")
    pages = pages.union(pages.where("page_id % 7 = 0"))  # pages captured twice
    one, other = (merkle_tree(archive_records(x, 1 << 17)) for x in (pages.repartition(3), pages.orderBy(F.desc("url")).repartition(11, "html")))
    assert audit(one, other).count() == 0 and one["records"].count() == pages.count()


def test_fixity_of_odd_rows(spark):
    # Made-up pages: nulls, a repeated row, a very long page, and columns named like the operator's own.
    kind = "page_id long, url string, html string, file string, offset string, record string, key string, length string"
    pages = [(1, None, None), (1, None, None), (None, "u", "h"), (2, "", ""), (3, "long", "<p>word</p>" * 300_000)]
    odd = spark.createDataFrame([(*p, "f", "o", "r", "k", "l") for p in pages], kind)
    records = archive_records(odd)
    assert records.columns == ["page_id", "file", "offset", "length", "record"] and records.count() == 5
    assert max(r.length for r in records.collect()) > 3_300_000
    assert audit(merkle_tree(archive_records(odd.limit(0))), merkle_tree(records)).count() == 5
    assert audit(merkle_tree(archive_records(odd.limit(0))), merkle_tree(archive_records(odd.limit(0)))).count() == 0


def test_transcript_roles(spark):
    # Made-up chats; every seventh turn lacks its speaker marker.
    def chat(i):
        lines, states, turns = [], [], []
        for t in range(6):
            role, text = t % 2, [f"What is {i} plus {t}?", f"It is {i + t}.\nHere is a longer line about the sum {'of numbers ' * 9}"][t % 2]
            mark = "" if (i * 6 + t) % 7 == 3 else ["User: ", "Assistant: "][role]
            own = (mark + text).split("\n")
            lines += own
            states += [2 * role] + [2 * role + 1] * (len(own) - 1)
            turns.append((["user", "assistant"][role], text))
        return i, "\n".join(lines), states, turns

    chats = [chat(i) for i in range(80)]
    known = spark.createDataFrame([c[:3] for c in chats[:60]], "id long, text string, line_states array<int>")
    model = transcripts.fit_roles(known)
    new = spark.createDataFrame([c[:2] for c in chats[60:]] + [(900, None), (901, " \n"), (902, "hello")], "id long, text string")
    found = {r.id: r for r in transcripts.parse_transcripts(new, model).collect()}
    right = [[(t.role, t.text) for t in found[i].turns] == turns for i, _, _, turns in chats[60:]]
    assert np.mean(right) > 0.9
    assert found[900].turns == [] and found[901].chat == "" and len(found[902].turns) == 1
    assert transcripts.parse_transcripts(new.limit(0), model).count() == 0


def test_pipeline(spark, sf_dir):
    import corpus_pipeline

    docs = read_table(spark, sf_dir, "documents")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, sf_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > 990 and sizes[-1] > 800
    assert docs.where("n_chars <> char_length(text)").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert last.select("doc_id").distinct().count() == sizes[-1]


def test_pipeline_stages_on_odd_rows(spark, sf_dir):
    import corpus_pipeline

    kind = "doc_id long, text string, lang string, source string, n_chars long"
    row = lambda i, t: (i, t, "en" if t else None, None, len(t or ""))
    data = [row(i, t) for i, t in ODD] + [row(None, "another story without a number, told by nobody here")]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], kind), sf_dir).count() == 0, name
    known = corpus_pipeline.known_language(spark, spark.createDataFrame(data, kind), sf_dir).collect()
    assert {0, 1, 2, 4} & {r.doc_id for r in known} == set() and sum(r.doc_id == 5 for r in known) == 2
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(data, kind), sf_dir).collect()
    # Documents 6 and 8 have nearly the same shingles as 5.
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept) == [-1, -1, 0, 1, 2, 3, 4, 5, 7, 9]
    assert [r.text for r in kept if r.doc_id == 5] == [PROSE]
    unchanged = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(data, kind), sf_dir)
    assert sorted(map(str, unchanged.collect())) == sorted(map(str, spark.createDataFrame(data, kind).collect()))


def test_encoder_matches_whole_texts():
    rng = np.random.default_rng(3)
    signs = list("abcXYZéÉßµªº¼ \n\t.,'s.'t!?012ǅΣσİı́\x1c\x85漢")
    found = encoder(word_tokenizer_path())
    for text in ["".join(rng.choice(signs, 60)) for _ in range(3000)] + ["<|endoftext|> a<|endoftext|>b", "don't. it's, we'll."]:
        assert found.encode(text) == true_ids(text)[:-1].tobytes()
    other = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert other.encode(" a  b") == np.asarray(other.tokenizer.encode(" a  b").ids, "<u4").tobytes()


def test_encoder_keeps_frequent_words(monkeypatch):
    class Counted:
        def __init__(self, model):
            self.model, self.seen = model, Counter()

        def tokenize(self, word):
            self.seen[word] += 1
            return self.model.tokenize(word)

    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    found = tokens.Encoder(word_tokenizer_path())
    found.words.model = Counted(found.words.model)
    text = " ".join(f"often {a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz")
    assert found.encode(text) == true_ids(text)[:-1].tobytes()
    assert set(found.words.model.seen.values()) == {1} and len(found.words.model.seen) == 601
    assert len(found.words) + len(found.words.earlier) <= 200


def test_latent_space_needs_no_more_python_workers(spark):
    def groups():
        found = set()
        for path in glob.glob("/proc/[0-9]*/cmdline"):
            with contextlib.suppress(OSError), open(path, "rb") as command:
                if b"pyspark.daemon" in command.read():
                    found.add(os.getpgid(int(path.split("/")[2])))
        return found

    rng = np.random.default_rng(2)
    dense = np.where(rng.random((300, 700)) < 0.02, rng.random((300, 700)), 0) + np.outer(rng.random(300), np.arange(700) % 7 == 0)
    spark.range(1).mapInArrow(lambda batches: batches, "id long").collect()
    before = groups()
    basis = decontaminate._basis(spark, [(np.flatnonzero(v), v[v != 0]) for v in dense], 700, 20)
    assert groups() <= before
    assert np.allclose(basis.T @ basis, np.eye(20))
    assert np.isclose(np.linalg.norm(np.linalg.svd(dense)[2][0] @ basis), 1)  # the first direction lies in the space


def test_word_hashes_follow_words():
    from marketlens.llm.words import hash_words

    hashes, first = hash_words(pa.array(["aB c", "c  ab", "", "x " * 1_500_000 + "ab"]), "folded")
    assert first.tolist() == [0, 2, 4, 4, 1_500_005]
    assert hashes[0] == hashes[3] == hashes[-1] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3
