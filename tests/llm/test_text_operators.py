"""Text operators against plain restatements of what they return, on small and odd rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.llm import benchmark_leaks, byte_language, importance, license_notices, near_duplicates, passages, pieces, repeated_bytes
from monsoon.sources.tables import read_table

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# The operators use these names inside; a table may have columns of the same names.
CLASHING = "id string, anchor string, phrase string, refs string, band string, rep string, component string, tokens string, letters string"


def made_up_texts() -> list[tuple]:
    """Invented words with shared passages, copies, edits, and texts that are null, blank or long."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 60)]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        rows.append((i * 7 % 61, f"{parts[0]} {rng.choice(shared)}\n{parts[1]}\t{rng.choice(shared)}  {parts[2]}"))
    base = " ".join(word() for _ in range(120)).split()
    for i in range(100, 112):
        copy = list(base)
        copy[rng.randrange(120)] = "edited"
        rows.append((i, " ".join(copy)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "one"), (204, "one two"), (205, "One TWO"), (206, "é" * 70 + " ñandú 日本"), (207, "é" * 70)]
    rows += [(208, " ".join(base * 200)), (209, "x" * 5000), (None, shared[3])]
    return rows


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string")


@pytest.fixture(scope="module")
def widened(spark, texts):
    """The same rows with columns whose names clash, all null."""
    return texts.select("*", *[F.lit(None).cast("string").alias(c.split()[0]) for c in CLASHING.split(", ")])


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect() if r[0] is not None}


def brute_passages(rows, length):
    first, out = {}, {}
    for i, text in sorted(r for r in rows if r[0] is not None):
        words = SPACE_WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if first.setdefault(tuple(words[k : k + length]), i) < i:
                gone[k : k + length] = [True] * length
        out[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    return out


@pytest.mark.parametrize("length", [3, 13])
def test_passages_match_brute_force(widened, length):
    found = passages.remove_repeated_passages(widened, length).select("id", "n_words", "n_removed", "kept_text")
    got = {i: (n, gone, SPACE_WORDS.findall(text)) for i, (n, gone, text) in by_id(found).items()}
    assert got == brute_passages(made_up_texts(), length)


def test_factors_cover_the_removed_words(texts):
    for row in passages.remove_repeated_passages(texts, 13).where("id is not null").collect():
        covered = {w for f in row.factors for w in range(f.start, f.start + f.length)}
        assert len(covered) == row.n_removed
        assert all(f.reference < row.id for f in row.factors)


def test_factors_are_the_longest_matches_with_first_uses(texts):
    length, held, first = 3, {}, {}
    for i, text in sorted(r for r in made_up_texts() if r[0] is not None):
        words = held[i] = SPACE_WORDS.findall(text or "")
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k : k + length]), (i, k))
    seen = 0
    for row in passages.remove_repeated_passages(texts, length).where("id is not null").collect():
        words, want = held[row.id], []
        sources = [first[tuple(words[k : k + length])] for k in range(len(words) - length + 1)]
        k = 0
        while k < len(sources):
            (source, place), n = sources[k], 1
            if source < row.id:
                while k + n < len(sources) and sources[k + n] == (source, place + n):
                    n += 1
                want.append((k, n + length - 1, source, place))
                assert words[k : k + n + length - 1] == held[source][place : place + n + length - 1]
            k += n
        assert [tuple(f) for f in row.factors] == want
        seen += len(want)
    assert seen > 10


def test_passages_of_texts_that_share_an_id_stay_apart(spark):
    """Invented rows: two texts with id 2, of which only one repeats an earlier text."""
    copied, own = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own)], "doc_id long, text string")
    removed = passages.remove_repeated_passages(docs, 13).select("id", "n_removed").collect()
    assert Counter(map(tuple, removed)) == {(1, 0): 1, (2, 20): 1, (2, 0): 1}


def test_repeated_bytes_match_brute_force(widened):
    first, want = {}, {}
    for i, text in sorted(r for r in made_up_texts() if r[0] is not None):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    got = {i: (*r[:3], bytes(r[3])) for i, r in by_id(repeated_bytes.remove_repeated_bytes(widened)).items()}
    assert got == want


@pytest.mark.parametrize("letters", [b"ab", b"abcdefgh", bytes([0, 1, 255])])
def test_merged_transforms_find_strings_held_earlier(letters):
    rng = np.random.default_rng(5)
    for length in (3, 5, 8) * 10:
        texts = [bytes(rng.choice(list(letters), rng.integers(length, 25)).tolist()) for _ in range(rng.integers(1, 9))]
        ids = rng.integers(0, 5, len(texts))
        parts = [[x[k : k + length] for k in range(len(x) - length + 1)] for x in texts]
        want = {(r, k) for r, own in enumerate(parts) for k, part in enumerate(own) if any(part in p and i < ids[r] for p, i in zip(parts, ids))}
        runs = zip(*repeated_bytes.held_earlier(texts, ids, length))
        assert {(r, k) for r, start, end in runs for k in range(start, end)} == want


def test_near_duplicates_match_brute_force(widened):
    sets = {}
    for i, text in made_up_texts():
        words = SPACE_WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    sets.pop(None)
    group = {i: i for i in sets}
    for _ in sets:  # labels spread along links until they rest
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.near_duplicate_groups(widened, shingle_words=3, percent=85))
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_candidate_groups_are_compared_in_blocks(texts, monkeypatch):
    whole = by_id(near_duplicates.near_duplicate_groups(texts, 3, 85))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 3)
    assert by_id(near_duplicates.near_duplicate_groups(texts, 3, 85)) == whole


def test_copies_of_test_items_are_found_with_edits(spark, widened):
    item = "which of these rivers flows through more than two of the named countries on its way"
    edited = "some words first which of those rivers flows through more than two named countries on its long way and more"
    docs = widened.select("doc_id", "text").union(spark.createDataFrame([(900, edited), (901, item.upper()), (902, None)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "no such thing here")], "item_id long, text string")
    got = benchmark_leaks.benchmark_copies(docs, items).collect()
    assert {(r.id, r.item_id) for r in got} == {(900, 1), (901, 1)}
    assert {r.id: (r.start_word, r.n_words) for r in got} == {900: (3, 15), 901: (0, 16)}
    left = benchmark_leaks.without_benchmark_copies(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 2


def test_edited_copies_are_found_however_many_there_are(spark):
    # a made-up item; the edited copies keep 15 of its 36 seeds
    item = [f"w{i}" for i in range(38)]
    edited = item[:17] + [x if i % 3 else "other" for i, x in enumerate(item[17:])]
    rows = [(0, " ".join(item))] + [(i, f"doc {i} " + " ".join(edited)) for i in range(1, 301)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = benchmark_leaks.benchmark_copies(docs, items).collect()
    assert sorted(r.id for r in got) == list(range(301))
    assert benchmark_leaks.without_benchmark_copies(docs, items).count() == 0


def test_copies_with_a_long_insertion_and_copies_in_a_row(spark):
    item = [f"w{i}" for i in range(38)]
    extra = [f"x{i}" for i in range(31)]
    edited = item[:10] + ["other"] * 3 + item[13:]
    rows = [(n, " ".join(extra + item[:19] + extra[:n] + item[19:] + extra)) for n in (19, 20, 30, 31)]
    rows.append((100, " ".join(item + edited + item + extra + edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = benchmark_leaks.benchmark_copies(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    found = sorted((r.id, r.start_word, r.n_words) for r in got.collect())
    assert found == [(19, 31, 57), (20, 31, 58), (30, 31, 68), (100, 0, 38), (100, 38, 38), (100, 76, 38), (100, 145, 38)]


def test_importance_keeps_good_texts(spark, sf_small):
    docs, labels = read_table(spark, sf_small, "documents"), read_table(spark, sf_small, "labels")
    kept = importance.keep_by_importance(docs, labels)
    assert kept.schema == docs.schema
    found = importance.select_by_importance(docs, labels).withColumnRenamed("id", "doc_id").join(labels, "doc_id")
    share = lambda rows: found.where(rows).agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert share("quality = 1 and toxic = 0") > 0.99 and share("quality = 0") < 0.2
    assert kept.count() == importance.select_by_importance(docs, labels).where("kept").count()


def test_importance_rejects_toxic_texts_of_good_quality(spark):
    # made-up words; every fourth text has an insult among them, and half of the texts have labels
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(50)]
    rows = []
    for i in range(400):
        insult = ["nitwit"] * 8 if i % 4 == 0 else []
        rows.append((i, " ".join(rng.sample(rng.choices(vocabulary, k=100) + insult, 100 + len(insult)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(200).selectExpr("id as doc_id", "1 as quality", "int(id % 4 = 0) as toxic")
    kept = [r.doc_id for r in importance.keep_by_importance(docs, labels).where("doc_id >= 200").collect()]
    assert sum(i % 4 == 0 for i in kept) <= 2 and sum(i % 4 > 0 for i in kept) >= 145


def test_kth_largest_with_ties(spark):
    values = [3.0, 1.0, 3.0, 2.0, 2.0, 2.0, -5.0, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [importance.kth_largest(df, k, bins=2) for k in range(1, 9)] == sorted(values, reverse=True)


def test_license_notices_with_errors(spark):
    rows = [
        (1, "Released under the MIT Licence, all rigths reserved"),
        (2, "See the GNU General\nPublic-License; MIT License. mit license"),
        (3, "emit licensee"),
        (4, None),
    ]
    got = {r.id: r for r in license_notices.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [sorted(n.label for n in got[i].notices) for i in (1, 3, 4)] == [["all-rights-reserved", "mit"], [], []]
    assert (got[2].n_words, got[2].n_phrases, got[2].first_word, got[2].last_word) == (10, 3, 2, 8)
    assert got[2].phrase_labels == ["gpl", "mit"] and got[4].first_word is None


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces.load(pieces.default_model())


def test_pieces_score_as_the_library_does(vocabulary, texts):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(pieces.default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # unigram
    for i, piece in enumerate(model.pieces):
        if piece.type in (1, 4):
            piece.score, piece.type = float(vocabulary.scores[i]), 1
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    score = lambda ids: sum(float(vocabulary.scores[i]) for i in ids)
    for row in pieces.encode(texts, vocabulary).join(texts, F.col("id") == F.col("doc_id")).collect():
        want = library.encode(row.text or "")
        assert len(row.tokens) == len(want) and score(row.tokens) == pytest.approx(score(want), rel=1e-5)


def test_pieces_decode_to_the_text(vocabulary, widened):
    got = by_id(pieces.decode(pieces.encode(widened, vocabulary), vocabulary).select("id", "text"))
    assert got == {i: (text or "",) for i, text in made_up_texts() if i is not None}


def test_language_of_held_out_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    network = byte_language.learn(docs)
    found = byte_language.predict_language(docs, network).join(docs, F.col("id") == F.col("doc_id"))
    held = found.where(byte_language.held_out("doc_id") & F.col("lang").isNotNull())
    assert held.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 4")], "doc_id long, text string")
    assert by_id(byte_language.predict_language(odd, network)) == {i: ("und", 0.0) for i in (1, 2, 3)}


def test_empty_tables_give_empty_results(spark, texts, vocabulary):
    none = texts.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    network = byte_language.learn(none.withColumn("lang", F.lit("en")))
    for out in (
        passages.remove_repeated_passages(none, 13),
        repeated_bytes.remove_repeated_bytes(none),
        near_duplicates.near_duplicate_groups(none),
        benchmark_leaks.benchmark_copies(none, items),
        importance.select_by_importance(none, labels),
        importance.keep_by_importance(none, labels),
        license_notices.license_notices(none),
        pieces.encode(none, vocabulary),
        byte_language.predict_language(none, network),
    ):
        assert out.count() == 0


def test_repeated_rows_get_equal_results(spark, vocabulary):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    removed = passages.remove_repeated_passages(docs, 13).select("id", "n_removed").collect()
    assert Counter(map(tuple, removed)) == {(1, 0): 2, (2, 30): 2}
    groups = near_duplicates.near_duplicate_groups(docs).select("id", "component_id").collect()
    assert Counter(map(tuple, groups)) == {(1, 1): 2, (2, 1): 2}
    assert hashlib.sha256(text.encode()).hexdigest() in {
        r[0] for r in pieces.decode(pieces.encode(docs, vocabulary), vocabulary).select(F.sha2("text", 256)).collect()
    }
