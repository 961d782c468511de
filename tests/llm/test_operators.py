"""Corpus operators against direct computations on small made-up texts, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import (decontamination, fingerprints, language, likelihood, lines, mixing, nearduplicates, quality, tokenfiles,
                             toxicity)
from fleetledger.llm.queries import END_ID, PIECES, TOKENIZER, tokenizer_file
from fleetledger.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, label string"


def made_up(n=60, seed=1):
    """Made-up texts: syllable words, with a null, an empty, a blank and a one-word text, repeats and near copies."""
    rng = random.Random(seed)
    syllables = {"aa": ["ba", "ko", "ti", "ra", "mu"], "bb": ["ñe", "zo", "xi", "qu", "vo"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 4)))
    texts = []
    for _ in range(n):
        lang = rng.choice(["aa", "bb"])
        texts.append((" ".join(word(lang) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(rng.randint(8, 80))), lang))
    words = texts[0][0].split(" ")
    texts += [texts[0], (" ".join(words[:-1] + ["changed"]), "aa"), (None, None), ("", "aa"), (" \n ", "aa"), ("One", "bb"), ("  two   gaps \n\n x ", "aa")]
    return [(k, t, lang, None if k % 7 == 0 else f"s{k % 4}", len(t or ""), -k, "x") for k, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_fingerprints_of_edited_texts(docs, rows):
    found, texts = by_id(fingerprints.compare_edits(docs)), [r[1] or "" for r in rows]
    for k, text in enumerate(texts):
        third = len(text) // 3
        edited = text[:len(text) - third] + texts[k - 1][:third]
        assert found[k].n_chars == len(text) and found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[k].fingerprint == found[k].edited_fingerprint) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
        assert 0 <= found[k].near_next <= 1 and 0 <= found[k].near_edited <= 1
    assert len({r.fingerprint for r in found.values()}) == len({tuple(sorted(t.split("\n"))) for t in texts})


def test_fingerprints_add_up(spark):
    row = spark.sql("select 'some longer words.\nand other long words' as x, 'd\nc' as y, 'c\nd\nsome longer words.\nand other long words' as whole, 'and other long words\nsome longer words.' as turned").select(
        *[fingerprints.encoded(p) for p in (fingerprints.combined(fingerprints.fingerprint(F.col("x")), fingerprints.fingerprint(F.col("y"))),
                                            fingerprints.fingerprint(F.col("whole")), fingerprints.fingerprint(F.col("x")), fingerprints.fingerprint(F.col("turned")))]).first()
    assert row[0] == row[1] != row[2] == row[3]


def test_likeness_of_texts_without_marks(spark):
    # Made-up texts of 60 words without any punctuation: two thirds of each are in its edited copy.
    rng = random.Random(8)
    texts = [(k, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60))) for k in range(50)]
    found = fingerprints.compare_edits(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.near_edited > max(0.3, r.near_next) for r in found)


def test_languages(docs, rows, none):
    found = by_id(language.identify(docs, language.learn(docs.where("doc_id % 3 > 0"))))
    for k, text, lang, *_ in rows:
        letters = any(c.isalpha() for c in text or "")
        assert found[k].lang_pred == (lang if letters and len(text) > 30 else found[k].lang_pred)
        assert (found[k].lang_pred == "und") == (not letters)
    assert {r.lang_pred for r in language.identify(docs, language.learn(none)).collect()} == {"und"}


def test_mix_fills_targets(docs, rows, none):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    total = sum(r.size for r in found)
    assert total == sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)
    goals = {r.source: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in goals.values()) == pytest.approx(total) and all(t <= 3 * s + 1e-6 for t, s in goals.values())
    for source, (target, _) in goals.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.repeats for r in own) - target) <= max(r.size for r in own) and max(r.repeats for r in own) <= 3
    assert mixing.mix_sources(none).count() == 0


def test_repeated_lines(spark):
    # Made-up lines: the second document repeats a line with one word changed, the third in capitals.
    line = " ".join(f"word{chr(97 + k)}{chr(97 + k)}" for k in range(20)) + " again and again" * 15
    texts = [(1, f"first\n{line}"), (2, f"{line.replace("wordcc", "wordcd")}\nown words here that nobody else has at all"),
             (3, f"first\n{line.upper()}!"), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    removed = lines.repeated_lines(docs)
    assert {(r.doc_id, r["at"]) for r in removed.collect()} == {(2, 0), (3, 0), (3, 1)}
    left = by_id(lines.without_lines(docs, removed))
    assert left[1].text == texts[0][1] and left[3].text == "" and left[4].text is None and left[5].text == ""
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_of_ordinary_length(spark):
    # Made-up lines of 10 to 30 words, each with a copy in which up to a fifth of the characters belong to other words.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10)))
    pairs = []
    for k in range(300):
        line = [word() for _ in range(10 + k % 21)]
        copy, left = list(line), len(" ".join(line)) // 5
        for at in rng.sample(range(len(line)), len(line)):
            if len(line[at]) <= left:
                left -= len(line[at])
                copy[at] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=len(line[at])))
        pairs.append((" ".join(line), " ".join(copy)))
    texts = [(k, "\n".join(p[k] for p in pairs)) for k in range(2)]
    removed = {(r.doc_id, r["at"]) for r in lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert removed <= {(1, k) for k in range(300)} and len(removed) >= 0.97 * 300


def test_repeated_lines_with_typos(spark):
    # Made-up lines of 5 to 30 words, each with a copy that has one letter changed in three of ten words.
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lines_of = [[], []]
    for k in range(400):
        line = ["".join(rng.choices(letters, k=rng.randint(3, 10))) for _ in range(5 + k % 26)]
        copy = list(line)
        for at in rng.sample(range(len(line)), max(1, round(0.3 * len(line)))):
            copy[at] = copy[at][:1] + rng.choice(letters) + copy[at][2:]
        for side, words in zip(lines_of, (line, copy), strict=True):
            side.append(" ".join(words))
    docs = spark.createDataFrame([(k, "\n".join(side)) for k, side in enumerate(lines_of)], "doc_id long, text string")
    removed = {(r.doc_id, r["at"]) for r in lines.repeated_lines(docs).collect()}
    assert removed <= {(1, k) for k in range(400)} and len(removed) >= 0.98 * 400


def test_unlike_lines_of_common_words_are_not_compared(spark):
    # Made-up lines of 20 words each, all from the same 200 words.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(200)]
    made = [(k, " ".join(rng.choices(words, k=20))) for k in range(3000)]
    assert lines.shared_bands(spark.createDataFrame(made, "id long, line string")).count() <= 30


def test_short_and_unspaced_lines(spark):
    # Made-up texts: short copies, marks only, blank lines, and a line without spaces with one character changed.
    texts = [(1, "All rights reserved.\n\n***\n天地玄黄宇宙洪荒日月盈昃"), (2, "all rights reserved\n\n***\n天地玄黄宇宙洪荒日月盈冬\n---"), (3, " \nOne\nOne")]
    removed = lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r.doc_id, r["at"]) for r in removed.collect()} == {(2, 0), (2, 2), (2, 3), (3, 2)}


def test_token_files_round_trip(spark, docs, rows, none, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(docs, path, tokenizer_file(TOKENIZER), END_ID)
    found, start = by_id(tokenfiles.read_token_sums(spark, path)), 0
    for k, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    tokenfiles.write_token_files(none, path + "-none", tokenizer_file(TOKENIZER), END_ID)
    assert tokenfiles.read_token_sums(spark, path + "-none").count() == 0


def test_documents_over_several_chunks(monkeypatch):
    monkeypatch.setattr(tokenfiles, "CHUNK_IDS", 16)
    texts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 50, 16, 1)]
    chunks = [r for b in tokenfiles._chunks(iter(enumerate(texts)), 0) for r in b.to_pylist()]
    assert [c["size"] for c in chunks] == [16, 16, 16, 16, 6]
    assert b"".join(tokenfiles._restored(c["planes"]) for c in chunks) == b"".join(texts)
    data = os.urandom(1000)
    assert tokenfiles.joined_crc([(300, zlib.crc32(data[:300])), (0, 0), (700, zlib.crc32(data[300:]))]) == zlib.crc32(data)


def test_similar_documents(docs, rows, none):
    found = by_id(nearduplicates.join_similar(docs))
    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = [grams(r[1]) for r in rows]
    for a, x in enumerate(sets):
        links = [b for b, y in enumerate(sets) if a != b and x and len(x & y) >= 0.8 * len(x | y)]
        assert found[a].n_links == len(links) and all(found[b].class_id == found[a].class_id for b in links)
        assert links or found[a].class_id == a
    assert nearduplicates.join_similar(none).count() == 0


def test_blocks_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "BLOCK", 4)
    words = [f"w{k}" for k in range(200)]
    copies = [(k, " ".join(words[:k] + ["other"] + words[k + 1:])) for k in range(15)]
    found = nearduplicates.join_similar(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 14)}


def test_toxicity_finds_the_marked_words(spark, none):
    # Made-up labels: a text is toxic if it has the word "bad".
    rng = random.Random(3)
    texts = [(k, " ".join(rng.choices(["one", "two", "red", "sun"], k=20) + ["bad"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame([*texts, (400, None, 0), (401, "", None)], "doc_id long, text string, toxic int")
    weights = toxicity.learn(docs.drop("toxic"), docs.where("doc_id % 2 = 0 or doc_id % 3 = 0").select("doc_id", "toxic"))
    found = by_id(toxicity.score(docs, weights))
    assert all((found[k].score > 0.5) == bool(y) for k, _, y in texts) and found[400].score == found[401].score < 0.5
    assert {r.score for r in toxicity.score(docs, toxicity.learn(docs.drop("toxic"), docs.limit(0))).collect()} == {0.5}


def test_lattice_adds_up_all_cuts():
    import pyarrow as pa
    from fleetledger.llm.textarrays import slices, words

    pieces = likelihood.load_pieces(tokenizer_file(PIECES))
    part = next(slices(pa.array(["the Café", None, "x"])))
    found = words(part)
    lattice = likelihood.Lattice(pieces, part, found.start, found.end)
    table = {int(h): p for keys, numbers in zip(pieces.keys, pieces.numbers) for h, p in zip(keys[keys > 0], numbers[keys > 0])}
    def total(rest):
        return 1.0 if not rest else sum(np.exp(pieces.logs[table[h]]) * total(rest[k:]) for k in range(1, len(rest) + 1) if (h := likelihood._hash(rest[:k])) in table)
    assert np.exp(lattice.totals(lattice.forward())) == pytest.approx([total(w) for w in (b" the", " café".encode(), b" x")])
    uses = lattice.expected(np.array([1, 2, 1]))
    assert uses.sum() > 4 and np.isfinite(uses).all()


def test_scripts_of_many_letters_are_known(spark):
    """Made-up texts of 3,000 letters, few of them common, as in Chinese: unseen texts consist of known letters."""
    draw = np.random.default_rng(1)
    letters, rank = 0x4E00 + draw.permutation(3000), 1 / np.arange(1, 3001)
    rows = [(k, "".join(map(chr, draw.choice(letters, 400, p=rank / rank.sum()))), "zh") for k in range(300)]
    rows += [(k, " ".join("".join(draw.choice(list("abcdeilnorst"), 5)) for _ in range(60)), "xx") for k in range(300, 400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(texts.where("doc_id % 4 = 0"), language.learn(texts.where("doc_id % 4 > 0"))).collect()
    assert all(r.lang_pred == r.lang for r in found) and min(r.score for r in found if r.lang == "zh") > 0.9


def test_long_words_are_scored_like_short_ones(monkeypatch):
    import pyarrow as pa
    from fleetledger.llm.textarrays import slices, words

    pieces = likelihood.load_pieces(tokenizer_file(PIECES))
    part = next(slices(pa.array(["The encyclopædia", "a", "https://example.org/" + "abcXYZ09" * 20])))
    found, n = words(part), np.array([1, 3, 2, 5])
    monkeypatch.setattr(likelihood, "LONG", 10 ** 9)
    logs, uses = likelihood.spelled(pieces, part, found.start, found.end), likelihood.expected_uses(pieces, part, found.start, found.end, n)
    monkeypatch.setattr(likelihood, "LONG", 2)
    assert likelihood.spelled(pieces, part, found.start, found.end) == pytest.approx(logs)
    assert likelihood.expected_uses(pieces, part, found.start, found.end, n) == pytest.approx(uses)
    million = next(slices(pa.array(["q7Rz" * 250_000])))  # made up to stand for an embedded image
    assert np.isfinite(likelihood.spelled(pieces, million, np.array([0]), np.array([10 ** 6]))).all()


def test_likelihoods(docs, rows, none):
    model = likelihood.learn(docs.where("doc_id % 5 > 0"), likelihood.load_pieces(tokenizer_file(PIECES)))
    found = by_id(likelihood.score(docs, model))
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""]
    counts = {}
    for k, text, *_ in rows:
        for w in tokens(text) if k % 5 else ():
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for k, text, *_ in rows:
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(text))
        assert found[k].base_score == pytest.approx(base) and found[k].n_tokens == len(tokens(text))
        assert found[k].n_known == sum(w in counts for w in tokens(text)) and -np.inf < found[k].score < 0
    assert likelihood.score(docs, likelihood.learn(none, likelihood.load_pieces(tokenizer_file(PIECES)))).where("score < 0").count() == len(rows)


@pytest.mark.parametrize("block", [1, 10 ** 6])
def test_benchmark_passages(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    cut = re.sub(r"\s+", " ", rows[3][1])[:200]
    items = [(1, "Before " + cut.upper().replace("Ñ", "ñ")), (2, "one"), (3, None), (4, "!?"), (2, rows[5][1]), (5, "two gaps"), (None, "two gaps")]
    found = by_id(decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for k, text, *_ in rows:
        words, hit, named = split(text), set(), set()
        for item, passage in items:
            other = split(passage)
            size = min(13, len(other))
            for i in range(len(other) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == other[i:i + size]:
                        hit |= set(range(j, j + size))
                        named.add("" if item is None else str(item))
        assert (found[k].n_words, found[k].n_hit, [i or "" for i in found[k]["items"]]) == (len(words), len(hit), sorted(named))


def test_quality_tells_repeats_from_prose(spark, docs, rows, none):
    poor = [(1000 + k, " ".join([r[1].split()[0]] * 30) + "!!") for k, r in enumerate(rows[:60])]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(poor, "doc_id long, text string"))
    statistics = quality.text_statistics(both)
    labelled = statistics.withColumn("label", (F.col("doc_id") < 1000).cast("int"))
    found = by_id(quality.score(statistics, quality.learn(labelled.where("doc_id % 2 = 0 and doc_id not between 60 and 999"), "label")))
    assert all((found[k].score > 0.5) == (k < 60) for k in [*range(60), *range(1000, 1060)]) and len(found) == len(rows) + 60
    assert {r.score for r in quality.score(statistics, quality.learn(labelled.where("label = 1"), "label")).collect()} == {1.0}
    assert quality.text_statistics(none).count() == 0


def test_comparing_two_blocks_takes_little_memory():
    # Made-up shingle sets: variants of one text, dealt over two blocks.
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 62, 60)
    members = []
    for k in range(2000):
        grams = base.copy()
        changed = rng.random(60) < rng.choice([0.02, 0.3])
        grams[changed] = rng.integers(0, 2 ** 62, int(changed.sum()))
        members.append((k, k % 2, 1 + k % 3, np.unique(grams)))
    tracemalloc.start()
    found = list(nearduplicates._links(members, 0.8, True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(members) ** 2
    sets = [set(m[3].tolist()) for m in members]
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-6
    links = {key: n for key, _, n in found}
    for k in range(0, 2000, 100):
        assert links.get(k, 0) == sum(members[o][2] for o in range(2000) if o % 2 != k % 2 and near(k, o))
