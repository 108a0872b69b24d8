"""Corpus operators against plain versions, on texts and vectors made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersmith.llm import masked_model
from ordersmith.llm.boosted_trees import fit_trees
from ordersmith.llm.curriculum import mixed_documents, mixed_sizes
from ordersmith.llm.license_scan import NOTICES, Notices, license_notices
from ordersmith.llm.line_templates import without_recurring_lines
from ordersmith.llm.masked_model import subword_ids, text_scores
from ordersmith.llm.near_vectors import near_vector_components
from ordersmith.llm.packing import in_written_order, pack_documents, training_sequences
from ordersmith.llm.quality import text_statistics
from ordersmith.llm.repeated_passages import repeated_passages
from ordersmith.llm.staging import shared_folder, staged
from ordersmith.llm.token_files import TokenFile, read_token_files, write_token_files
from ordersmith.llm.tokens import default_vocabulary

DOCS = "doc_id long, text string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "A b\x1cc", "École ÉCOLE İstanbul ΣΣ maße, ŉ.", "<|startoftext|> <|STARTOFTEXT|>", "don't I'LL ' 12ab3 ªºµ", "word " * 9000]


def made_up(spark, texts, sources=("a", None)):
    return spark.createDataFrame([(k, t, sources[k % len(sources)], len(t or "")) for k, t in enumerate(texts)], DOCS)


def expected_ids(text):
    ids = Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def test_packing_keeps_every_token_once_and_pads_little(spark):
    texts = [*ODD_TEXTS, *[" ".join(random.Random(k).choices(["left", "right", "north,"], k=37 * k)) for k in range(60)]]
    rows = pack_documents(made_up(spark, texts).repartition(1)).collect()
    for k, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == expected_ids(text)
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and sum(n & (n - 1) != 0 for n in sequences.values()) <= 1


def test_sequences_follow_the_order_of_written_documents(spark):
    # Later files are larger, and a scan takes the largest first.
    texts = [" ".join(random.Random(k).choices(["left", "right", "north,", "up"], k=40 * (1 + k // 10))) for k in range(120)]
    docs = made_up(spark, texts).repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id")
    written = staged(docs, "test")
    assert [r.doc_id for r in in_written_order(written).collect()] == list(range(120))
    assert [r.doc_id for r in written.collect()] != list(range(120))
    # Small partitions would be joined into one task, which numbers its sequences by size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = training_sequences(spark, written, "").groupBy("doc_id").agg(F.min("sequence_id").alias("first")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    first = {r.doc_id: r.first for r in rows}
    assert max(first[k] for k in range(10)) < min(first[k] for k in range(110, 120))


def test_token_files_round_trip(spark):
    files = write_token_files(made_up(spark, ODD_TEXTS), shared_folder(spark, "test"))
    start = 0
    for k, r in enumerate(read_token_files(files).orderBy("doc_id").collect()):
        ids = expected_ids(ODD_TEXTS[k])
        assert tuple(r) == (k, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    ids, ends = TokenFile(files.orderBy("part").first()["path"]).row(0)
    assert len(ids) == len(ends) and ids[0] == 1 and ends[0]


def test_mix_meets_targets(spark):
    texts = [*ODD_TEXTS[:3], *["w " * (k % 40) for k in range(300)]]
    docs = made_up(spark, texts, ("b", "a", "c", None))
    rows = [(r.source_size, r.target, r["size"], sum(p.words for p in r.passes)) for r in mixed_sizes(docs).collect()]
    assert len(rows) == len(texts) and all(taken <= 2 * size for _, _, size, taken in rows)
    by_source = {}
    for source_size, target, _, taken in rows:
        by_source[source_size, target] = by_source.get((source_size, target), 0) + taken
    assert all(abs(taken - target) <= 1 and target <= 2 * size for (size, target), taken in by_source.items())
    assert abs(sum(t for _, t in by_source) - 1.5 * sum(s for s, _ in by_source)) < 1e-6
    assert mixed_documents(spark, docs, "").columns == docs.columns
    assert mixed_sizes(docs.limit(0)).count() == 0


def test_statistics_of_texts():
    assert text_statistics(None)[0] == [0, 0, 0, 0, 0]
    assert text_statistics("a b c d\na b c é\n\n#x\n#x")[0] == [10, 12, 2, 1, 6]


def test_trees_keep_their_constraints_and_predict_unseen_rows():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + rng.normal(0, 0.05, 3000) < 0.6).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000], np.array([-1, 0]))
    assert ((trees.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.93
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(trees.probability(line)) <= 1e-12).all()


def test_passages_that_documents_share(spark):
    rng = random.Random(1)
    words = lambda n: [f"{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(70)
    texts = [" ".join(x) for x in (words(90) + passage + words(30), passage[:60] + words(100), words(33) + passage[10:], words(200), passage[:49])]
    found = sorted(map(tuple, repeated_passages(made_up(spark, [*texts, None, ""])).collect()))
    assert found == [(0, 90, 70, 0), (1, 0, 60, 0), (2, 33, 60, 0)]


def test_licence_notices(spark):
    texts = ["some text.\nReleased under the MIT License.\nmore", "all rights reserved", "the mit licence of others", None, ""]
    assert [tuple(r) for r in license_notices(made_up(spark, texts)).orderBy("doc_id").collect()] == [(0, "MIT", 2, 5, 100), (1, "proprietary", 0, 3, 100)]


@pytest.mark.parametrize("version", ["2", "3"])
def test_versions_of_a_licence_are_told_apart(version):
    text = f"Notes. This work is licensed under the GNU General Public License, version {version}. More notes follow here."
    assert [n["license"] for n in Notices(NOTICES).scan(text)] == [f"GPL-{version}.0"]
    assert not Notices(NOTICES).scan(text.replace(f"version {version}", "version 7"))


def test_recurring_line_templates_keep_their_first_line(spark):
    texts = [f"own text number {'x' * k} here\nUser u{k} logged in at {k}:00 today" for k in range(12)] + [None, "short"]
    rows = without_recurring_lines(made_up(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[12].text is None and rows[13].text == "short"
    assert all("logged" not in r.text and r.n_dropped_lines >= 1 for r in rows[1:12])


def test_common_values_of_a_field_do_not_split_a_template(spark):
    texts = [f"This article was written by Name{'abcdefghijklmnopqrst'[k % 20]} for the City{'abcdefghijklmnopqrst'[k // 20 % 20]} edition" for k in range(1200)]
    rows = without_recurring_lines(made_up(spark, texts)).collect()
    assert sum(r.n_dropped_lines for r in rows) == 1199


def test_lines_of_one_document_and_tables_of_numbers_stay(spark):
    one = "\n".join(f"We went there with {x} and came back again" for x in "abcdefghijkl")
    tables = [f"{k} {k * k} {k + 7}\n1 2 3" for k in range(20, 40)]
    rows = without_recurring_lines(made_up(spark, [one, *tables])).orderBy("doc_id").collect()
    assert [r.n_dropped_lines for r in rows] == [0, 0, *[1] * 19]
    assert all(r.text == t.split("\n")[0] for r, t in zip(rows[2:], tables[1:]))


def test_short_lines_recur_only_as_they_are(spark):
    texts = [f"own{'x' * k}\nLes.\nAnd then\nPage {k}" for k in range(12)]
    rows = without_recurring_lines(made_up(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and all(r.text == f"own{'x' * k}\nPage {k}" for k, r in enumerate(rows[1:], 1))


def test_scores_prefer_the_order_of_words_that_the_corpus_has(spark):
    cycle = "one two three four five six seven eight".split()
    texts = [" ".join((cycle * 60)[k % 8 : k % 8 + 400]) for k in range(60)]
    mixed_up = cycle * 50
    random.Random(0).shuffle(mixed_up)
    rows = text_scores(made_up(spark, [*texts, " ".join(mixed_up), None])).orderBy("doc_id").collect()
    assert rows[0].mean_log_likelihood > rows[60].mean_log_likelihood + 0.5
    assert (rows[61].n_words, rows[61].log_likelihood, rows[61].mean_log_likelihood) == (0, 0.0, None)


def test_scores_tell_rare_words_apart_and_learn_from_every_place(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=7))
    # Made-up words, nearly all of them seen once: vowels with m and n in the corpus, other letters in the last text.
    texts = [" ".join(word("aeioumn") for _ in range(200)) for _ in range(60)] + [" ".join(word("bcdfghjkqvwxz") for _ in range(200))]
    docs = made_up(spark, texts)
    rows = text_scores(docs).orderBy("doc_id").collect()
    assert rows[60].mean_log_likelihood < min(r.mean_log_likelihood for r in rows[:60]) - 1

    ids, counts = subword_ids(docs)
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(masked_model, "train", lambda values, size, around, words, squares: seen.extend(words))
        local = [pa.RecordBatch.from_pydict({"ids": [bytes(r.ids) for r in ids.collect()]})]
        for turn in range(masked_model.ROUNDS):
            list(masked_model.learned(local, masked_model.first_parameters(counts), masked_model.group_size(len(counts)), turn, masked_model.ROUNDS))
    assert np.array_equal(np.bincount(seen), counts)


def test_contexts_end_with_their_text():
    texts = [np.array(x, "<u2") for x in ([5, 6, 7, 8], [], [9])]
    row, places = masked_model.laid_out(texts)
    assert row[places].tolist() == [5, 6, 7, 8, 9]
    assert masked_model.contexts(row, places).tolist() == [[0, 0, 6, 7], [0, 5, 7, 8], [5, 6, 8, 0], [6, 7, 0, 0], [0, 0, 0, 0]]
    assert [row[masked_model.laid_out(texts, turn, 3)[1]].tolist() for turn in range(3)] == [[5, 8, 9], [6], [7]]


def test_a_training_step_moves_what_it_saw_and_lowers_the_loss():
    counts = np.arange(50, 0, -1.0)
    values, size = masked_model.first_parameters(counts), masked_model.group_size(len(counts))
    text, before, squares = np.array([3, 4, 5, 3, 4, 5], "<u2"), values.copy(), np.full(len(values), 1e-4, np.float32)
    row, places = masked_model.laid_out([text])
    masked_model.train(values, size, masked_model.contexts(row, places), text.astype(np.int64), squares)
    moved = {k: (x != masked_model.unpacked(before, size)[k]).any(axis=-1) for k, x in masked_model.unpacked(values, size).items()}
    assert np.flatnonzero(moved["embedding"]).tolist() == [0, 3, 4, 5] and np.flatnonzero(moved["member_bias"]).tolist() == [0]
    assert masked_model.log_likelihoods(values, size, [text]) > masked_model.log_likelihoods(before, size, [text])


def test_near_vectors_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres[k % 60] + rng.normal(size=(1, 16)) * 0.15 for k in range(900)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    found = near_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([r.n_links for r in found])
    assert (links[:900] <= true).all() and links.sum() >= 0.95 * true.sum()
    assert all(r.n_links == 0 and r.kept and r.component_id == r.vec_id for r in found[900:])
