"""Token files, mixing, licences, vectors, models and the pipeline on small inputs."""

import os
import random
import tracemalloc
from importlib.resources import files
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faresight.llm import cap_filters
from faresight.llm.cap_filters import ProductCode, exceeded_by, near_vectors
from faresight.llm.components import connected_components
from faresight.llm.folds import held_out, training_sample
from faresight.llm.language_crf import document_languages, fit_languages, with_language
from faresight.llm.licences import find_licences, known_digests
from faresight.llm.licence_texts import MIT
from faresight.llm.source_mixing import mix_sources, temperature_mix, word_count
from faresight.llm.storage import stored
from faresight.llm.token_coder import CHECKPOINT_STEPS, Table, decode_block, encode_block
from faresight.llm.token_files import read_token_files, write_token_files
from faresight.llm.toxicity import fit_toxicity, swap_identity, with_toxicity
from tests.llm import reference

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("n", [0, 1, 63, 200, 70_000])
@pytest.mark.parametrize("kinds", [1, 3, 49_000])
def test_token_blocks_round_trip(n, kinds):
    tokens = (np.random.default_rng(n).zipf(1.3, n) % kinds).astype(np.uint32)
    table = Table.unpack(Table.of(tokens).pack())
    block = encode_block(tokens, table)
    assert (decode_block(block, table) == tokens).all()
    for k in range(1, len(block["places"]) // 8):
        assert (decode_block(block, table, k) == tokens[k * CHECKPOINT_STEPS * block["lanes"] :]).all()


def test_damaged_block_is_noticed():
    tokens = np.arange(5000, dtype=np.uint32) % 7
    table = Table.of(tokens)
    block = encode_block(tokens, table)
    with pytest.raises(ValueError):
        decode_block(block | {"crc": block["crc"] ^ 1}, table)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = open(file, encoding="utf-8").read()
    texts = [
        None, "", "   ", "Don't STOP, it's 10.05% of 0 0.", "a.b,c.,d ..,x", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
        "é́ é, ñ.\tTab\x1cfile wide gap", "我们 are 日本語。", "word, " * 3000, "0", "A\r\nB\x0b.C", "ﬁ İ ß.",
    ]
    rows = [(7 * k % 11 if k else None, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_token_files(docs, f"{scratch_dir}/tokens", definition, task_bytes=3000)
    found = read_token_files(spark, f"{scratch_dir}/tokens").collect()
    tokenizer = Tokenizer.from_str(definition)
    start = 0
    for (i, text), got in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")), sorted(found, key=lambda r: r.start), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got.doc_id, got.start, got.n_tokens) == (i, start, len(ids))
        assert bytes(got.ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)
    write_token_files(docs.limit(0), f"{scratch_dir}/none", definition)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_token_ids_are_read_without_a_shuffle(spark, scratch_dir):
    docs = spark.createDataFrame([(k, "some words") for k in range(20)], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        write_token_files(docs, f"{scratch_dir}/tokens", f.read())
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for files too large to be broadcast
    try:
        plan = read_token_files(spark, f"{scratch_dir}/tokens")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_mix_targets():
    tokens = np.array([1000.0, 100.0, 10.0])
    mix = temperature_mix(tokens, repeats=2)
    reads = mix.weights * mix.budget / tokens
    assert reads.min() == pytest.approx(1) and reads.max() == pytest.approx(2)
    mix = temperature_mix(tokens, entropy=1.2)
    assert -(mix.weights * np.log2(mix.weights)).sum() == pytest.approx(1.2)
    assert temperature_mix(tokens, entropy=9).exponent == 0


def test_mixing_meets_budgets(spark):
    r = random.Random(1)
    rows = [(i, " ".join("w" * r.randint(1, 60)), None, r.choice(["big"] * 8 + ["small", None]), 0) for i in range(2000)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, None, None, "odd", None)], DOCS)
    mixed = mix_sources(docs, block_tokens=500).withColumn("t", word_count(F.col("text"))).cache()
    have = {x.source: x.t for x in docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("t")).collect()}
    names = list(have)
    mix = temperature_mix(np.array([have[n] for n in names]))
    got = {x.source: x.t for x in mixed.groupBy("source").agg(F.sum("t").alias("t")).collect()}
    for name, weight in zip(names, mix.weights):
        assert abs(got[name] - weight * mix.budget) <= 2 * 61
    assert mixed.where("epoch = 0").count() == docs.count()
    assert mix_sources(docs.limit(0)).count() == 0
    small = mix_sources(docs, budget=5000, block_tokens=500, repeats=None).select(F.sum(word_count(F.col("text")))).first()[0]
    assert abs(small - 5000) <= 4 * 61


def test_mixing_order_shuffles_sources_and_passes(spark):
    rows = [(i, "w " * 20, None, "ab"[i % 2], 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("own") for c in ("rest", "blocks", "last_ticket", "_ticket", "ticket")})
    mixed = mix_sources(docs, budget=600 * 22 * 2, block_tokens=300)
    assert mixed.columns == [*docs.columns, "epoch", "mix_order"]
    passes = [mixed.where(F.col("epoch") == e).orderBy("mix_order").collect() for e in (0, 1)]
    assert len({r.mix_order for r in passes[0]}) == 600
    first, second = ([r.doc_id for r in p] for p in passes)
    assert sorted(first) == sorted(second) and first != second and first != sorted(first)
    changes = sum(x.source != y.source for x, y in zip(passes[0], passes[0][1:]))
    assert changes > 15  # about 90 blocks, not one source after the other


def test_licences(spark):
    texts = [
        None, "", "Copyright (c) 2020 Somebody", "The MIT Licence (MIT)\n\nCopyright 2001 A. Person\n" + MIT.upper().replace("\n", "  "),
        "prose\nRELEASED under the “MIT” licence\nLicensed under CC-BY NC 4.0", "Released under the MIT License. Not quite.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.stated) for r in find_licences(docs, known_digests(spark)).collect()}
    nothing = (None, [])
    assert found == {0: nothing, 1: nothing, 2: nothing, 3: ("MIT", ["MIT"]), 4: (None, ["CC-BY-NC-4.0", "MIT"]), 5: nothing}


def test_whole_long_licences(spark):
    # Holders are made up for the test.
    text = {f.name.removesuffix(".txt"): f.read_text() for f in files("faresight.llm").joinpath("licence_files").iterdir()}
    apache, bsd = text["Apache-2.0"], text["BSD-3-Clause"]
    own = bsd.replace("the University", "Example Ltd").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT OWNER OR")
    changed = [
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2021 Example Ltd")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + own.replace("The Regents of the University of California.", "2020, Example Ltd")),
        ("GPL-2.0-only", text["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        (None, apache.replace("perpetual", "brief")),
    ]
    cases = [*text.items(), *changed]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licence for r in find_licences(docs, known_digests(spark)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(cases)}
    assert {"Apache-2.0", "BSD-2-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(text)


@pytest.mark.parametrize("group_rows", [1024, 16])
def test_near_vectors(spark, group_rows):
    r = np.random.default_rng(2)
    centres = r.normal(size=(12, 24))
    made = [c + r.normal(size=24) * 0.11 * s for c in centres for s in r.random(12)] + list(r.normal(size=(60, 24)))
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows[: len(made)] + rows[-1:]}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = reference.components(label, links)
    found = near_vectors(table, group_rows=group_rows).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == {i: (sum(i in p for p in links), root[i]) for i in label}
    assert near_vectors(table.limit(0)).count() == 0


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    compared = cap_filters._compared
    seen = spark.sparkContext.accumulator(0)

    def counted(table, cosine):
        seen.add(len(table))
        return compared(table, cosine)

    monkeypatch.setattr(cap_filters, "_compared", counted)
    base = [float(x) for x in np.random.default_rng(3).normal(size=16)]
    near = [base[0] + 0.01, *base[1:]]
    rows = [(k, base if k % 3 else near, 0) for k in range(3000)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), group_rows=8)
    assert {(x.n_links, x.component_id) for x in found.collect()} == {(2999, 0)}
    assert 0 < seen.value <= 100


@pytest.mark.parametrize("group_rows", [1024, 8])
def test_vectors_of_every_length_are_compared(spark, group_rows):
    r = np.random.default_rng(5)
    vectors = [r.normal(size=n) for n in (6, 6, 7, 9) for _ in range(10)]
    rows = [(2 * k + i, [float(x) for x in v], 1) for k, v in enumerate(vectors) for i in (0, 1)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), group_rows=group_rows)
    assert {x.vec_id: x.component_id for x in found.collect()} == {i: i - i % 2 for i, *_ in rows}


def test_filters_for_many_vectors_need_little_memory():
    r = np.random.default_rng(7)
    first, second = r.normal(size=(2, 50, 30))
    sums = first[:, :, None] + second[:, None, :]
    assert exceeded_by(first, second, 0.02) == pytest.approx(np.quantile(sums, 0.98), abs=0.01)
    tracemalloc.start()
    ProductCode.fit(64, 600_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_components(spark):
    r = random.Random(6)
    links = [(k, k + 1) for k in range(100, 180)] + [(r.randrange(60), r.randrange(60)) for _ in range(40)]
    table = spark.createDataFrame([*links, (5, None), (None, 5)], "a long, b long")
    joined = {n for a, b in links if a != b for n in (a, b)}
    root = reference.components(joined, [p for p in links if p[0] != p[1]])
    assert {x.node: x.component for x in connected_components(table).collect()} == root


def test_training_never_sees_held_out_rows(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'t' AS text", "1 AS label")
    sample = training_sample(docs, docs.select("doc_id", "label"), 50)
    assert sample.count() == 50
    assert all(crc32(str(r.doc_id).encode()) % 4 != 2 for r in sample.collect())
    assert docs.where(held_out(F.col("doc_id"))).count() == sum(crc32(str(i).encode()) % 4 == 2 for i in range(400))


def test_toxicity_ignores_who_is_named(spark):
    # Invented sentences; "grunk" stands for an insult, and one group is insulted far more often.
    r = random.Random(3)
    plain = [f"word{k}" for k in range(50)]

    def sentence(*extra):
        return " ".join(r.sample([*r.sample(plain, 8), *extra], 8 + len(extra)))

    texts = [sentence("grunk", "muslims") for _ in range(150)] + [sentence("muslims") for _ in range(10)]
    texts += [sentence("grunk") for _ in range(50)] + [sentence("christians") for _ in range(100)] + [sentence() for _ in range(300)]
    toxic = np.array(["grunk" in t for t in texts], float)
    model = fit_toxicity(texts, toxic)
    score = dict(zip("abcd", model.scores(pa.array(["word1 muslims word2", "word1 christians word2", "word1 grunk", None]))))
    assert abs(score["a"] - score["b"]) < 0.02 and score["a"] < 0.3 < score["c"] and score["d"] < 0.3
    assert swap_identity("Muslims, and women.") == "jews, and men."
    docs = spark.createDataFrame([(1, None, 5.0), (2, "grunk", 5.0)], "doc_id long, text string, toxicity double")
    assert [x.toxicity > 0.3 for x in with_toxicity(docs, model).orderBy("doc_id").collect()] == [False, True]
    assert 0 < fit_toxicity([], np.zeros(0)).scores(pa.array(["x"]))[0] < 1


def test_languages_of_words_and_texts(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    known = ["the cat and the dog with this thing", "der hund und die katze mit dem ding"] * 60
    field = fit_languages(known, ["en", "de"] * 60)
    assert [x for _, x in field.label_words("the cat with this dog. der hund mit dem ding")] == ["en"] * 5 + ["de"] * 5
    docs = spark.createDataFrame([(1, None), (2, "12 — 34"), (3, ""), (4, "the dog " * 500)], "doc_id long, text string")
    assert [x.language.lang for x in with_language(docs, field).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]


def test_pipeline_drops_copies_that_share_four_fifths(spark, odd):
    # 56 shingles each, of which 51 are shared: 51 / 61 of the union.
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words), " ".join([*words[:30], "other", *words[31:]]), "something else entirely"]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, odd).collect()} == {0, 2}


def test_pipeline(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, odd), "test_pipeline")
        assert docs.count() > 0.7 * before.count(), name
        if name != "tokens":
            assert docs.columns == before.columns
    assert docs.agg(F.sum("n_tokens") == F.max(F.col("start") + F.col("n_tokens"))).first()[0]


def test_pipeline_writes_tokens_in_mixing_order(spark, odd):
    rows = [(i, f"text number {i}", None, "large" if i % 5 else "small", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    wanted = [r.doc_id for r in mix_sources(docs).orderBy("epoch", "mix_order").collect()]
    mixed = stored(corpus_pipeline.mix(spark, docs, odd), "test_pipeline")
    written = [r.doc_id for r in corpus_pipeline.write_tokens(spark, mixed, odd).orderBy("start").collect()]
    assert written == wanted
    # Second readings of the small source come after all first ones, in another order.
    assert sorted(written[:400]) == list(range(400)) != written[:400]
    again = written[400:]
    assert len(again) > 40 and again != [d for d in written[:400] if d in set(again)]
