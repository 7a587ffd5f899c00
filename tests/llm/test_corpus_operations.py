"""Corpus operations on small tables made up for the tests, with nulls, repeats and odd texts."""

import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smogflow.llm import benchmark, exact, lines, lm, packing, pages, passages, shards, simhash, toxicity
from smogflow.llm.common import components
from smogflow.llm.tokens import default_vocabulary, word_tokens

DRAW = random.Random(7)
WORDS = ["".join(DRAW.choice("abcdefghiklmnoprstuvw") for _ in range(DRAW.randint(2, 9))) for _ in range(3000)]


def prose(count, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def odd(spark):
    """Ids repeat, texts are null, empty, equal, very long; other columns have names the code uses too."""
    long = prose(6000, 1)
    rows = [(1, "a  b"), (2, "a b"), (3, None), (4, ""), (4, ""), (5, " "), (6, long), (7, long), (8, "Ünï 中文 ❤"), (9, "A b")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({c: F.lit("x") for c in ("key", "n", "root", "row", "score", "at", "digest", "size", "print")})


@pytest.fixture(scope="module")
def none(odd):
    return odd.filter("false")


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (7, 7), (200, 200)] + [(500 + i, 500) for i in range(60)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in (100, 101, 102)} | {500 + i: 500 for i in range(60)}


@pytest.mark.parametrize("digest", [exact.content_hash, lambda text: F.length(text)], ids=["md5", "colliding"])
def test_exact_duplicates(odd, none, digest):
    rows = exact.exact_duplicates(odd, digest).collect()
    groups = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert len(rows) == 10
    assert groups == {
        1: (1, 2, True), 2: (1, 2, False), 3: (3, 3, True), 4: (3, 3, False), 5: (5, 1, True),
        6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True), 9: (9, 1, True),
    }
    assert exact.exact_duplicates(none).count() == 0


def test_exact_duplicates_match_their_sql(spark, odd):
    import duckdb

    documents = odd.select("doc_id", "text").toPandas()
    expected = duckdb.sql(exact.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact.exact_duplicates(odd).collect())) == sorted(expected)


def test_shards_are_even_and_gapless(spark, odd, none):
    rows = [(i, "same" * 20 if i % 3 == 0 else prose(i % 50, i)) for i in range(900)]
    found = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert shards.balanced_shards(odd, 4).count() == 10 and shards.balanced_shards(none, 4).count() == 0


def test_fingerprints_link_like_all_pairs(spark, odd, none):
    texts = [prose(60, i) for i in range(40)]
    texts += [t + " " + WORDS[i] for i, t in enumerate(texts[:20])] + [t.upper() for t in texts[:5]]
    found = simhash.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).toPandas()
    prints = np.array([int(x, 16) for x in found.sort_values("doc_id").fingerprint], np.uint64)
    root = list(range(len(texts)))
    for _ in root:
        root = [min(root[j] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3)) for i in range(len(root))]
    assert found.sort_values("doc_id").component_id.tolist() == root
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert rows[3]["fingerprint"] == "0" * 16 and rows[4]["component_id"] == rows[5]["component_id"] == 3
    assert rows[7]["component_id"] == 6 and simhash.near_duplicates(none).count() == 0


def test_packing_places_every_token_once(odd, none):
    found = packing.packed_sequences(odd, capacity=512, keep_ids=True).toPandas()
    tokens = word_tokens(default_vocabulary())
    for doc_id, text in odd.select("doc_id", "text").distinct().collect():
        parts = found[found.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert b"".join(parts.ids) == tokens.encode((text or "").encode()) + struct.pack("<I", 1)
        assert all(zlib.crc32(ids) == crc for ids, crc in zip(parts.ids, parts.ids_crc32))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        ends = sequence.offset + sequence.length
        assert sequence.offset.tolist() == [0, *ends.tolist()[:-1]] and ends.iloc[-1] <= 512
    assert packing.packed_sequences(none).count() == 0


@pytest.mark.parametrize("long, short", [(2500, 1500), (2700, 1365)])
def test_packing_puts_short_pieces_beside_long_ones(long, short):
    kinds = packing.plan({long: 1000, short: 1000}, 4096)
    assert sum(many for many, _, _ in kinds) == 1000
    assert all(sum(many * inside.count(n) for many, _, inside in kinds) == 1000 for n in (long, short))


def test_word_tokens_equal_the_tokenizer():
    tokens = word_tokens(default_vocabulary())
    text = "it's I'M 5'7\" naïve Straße ÀÉ 中文 x y\u0085z <|endoftext|> İstanbul ΣΑΣ ½ ²x __a--b!! \x1c\x00 q\x00r"
    ids = tokens.encode(text.encode())
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == tokens._whole.encode(text, add_special_tokens=False).ids


def test_repeated_lines(spark, odd, none):
    line, other = prose(40, 1), prose(40, 2)
    near = " ".join(w if i != 20 else "changed" for i, w in enumerate(line.split()))
    rows = [(1, f"{line}\n\n{other}"), (2, near), (3, f"own words here\n{other}"), (4, None), (5, "\n \n")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in lines.line_duplicates(table).collect()}
    assert found == {(2, 0, 1, 0), (3, 1, 1, 2)}
    left = dict(lines.without_repeated_lines(table).collect())
    assert left == {1: rows[0][1], 2: "", 3: "own words here", 4: None, 5: "\n \n"}
    assert lines.without_repeated_lines(odd).columns == odd.columns and lines.line_duplicates(none).count() == 0


def test_edited_lines_lose_no_link_within_a_band(spark):
    draw, original = random.Random(3), prose(40, 1).split()
    copies = [
        " ".join(draw.choice(WORDS) if i in changed else w for i, w in enumerate(original))
        for changed in (draw.sample(range(40), draw.randint(1, 6)) for _ in range(80))
    ]
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    hashed = table.withColumn("set", lines.shingles(F.col("text"), lines.CANDIDATE_SHINGLE))
    bands = {r[0]: set(r[1:]) for r in hashed.select("doc_id", *lines._bands("set")).collect()}
    sets = [set(re.findall(r"(?=(\S.{0,5}))\S{1,6}", line)) for line in copies]
    close = [(a, b) for a in range(80) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]

    def copies_of(links):
        keep = list(range(80))
        for a, b in links:
            low, high = sorted((keep[a], keep[b]))
            keep = [low if k == high else k for k in keep]
        return {i: k for i, k in enumerate(keep) if i != k}

    found = {r.doc_id: r.keep_id for r in lines.line_duplicates(table).collect()}
    assert found == copies_of((a, b) for a, b in close if bands[a] & bands[b])
    assert len(found) >= 0.9 * len(copies_of(close)) > 0


def test_benchmark_passages_with_a_replaced_word(spark, odd, none):
    item = prose(30, 5)
    words = item.split()
    words[14] = "other"
    rows = [(1, prose(50, 6) + " " + item.upper()), (2, " ".join(words)), (3, prose(80, 7)), (4, None), (5, item[:20])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (10, item), (11, None), (None, "x"), (12, "too short")], "item_id long, text string")
    found = {tuple(r) for r in benchmark.benchmark_overlaps(table, items).collect()}
    assert found == {(1, 10, 50, 0, 30, 30), (2, 10, 0, 0, 30, 29)}
    assert {r["doc_id"] for r in benchmark.without_benchmark(table, items).collect()} == {3, 4, 5}
    assert benchmark.without_benchmark(odd, items).count() == 10 and benchmark.benchmark_overlaps(none, items).count() == 0


def test_shared_passages_with_changes(spark, odd, none):
    passage = prose(80, 11)
    words = passage.split()
    words[30], words[55] = "changed", "also"
    rows = [(1, f"{prose(40, 12)} {passage}"), (2, f"{' '.join(words)} {prose(30, 13)}"), (3, prose(200, 14)), (4, None)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, 0, 80, 1, 40, 80, 78)]
    assert {r["doc_id"] for r in passages.shared_passages(odd).collect()} == {7}
    assert passages.shared_passages(none).count() == 0


def test_shared_passages_leave_no_texts_to_move(spark):
    text = " ".join(f"word{i}" for i in range(60))
    found = passages.shared_passages(spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.other_id, r.n_equal) for r in found.collect()) == [(i, 0, 60) for i in range(1, 6)]


def test_chance_repeats_do_not_hide_a_shared_passage(spark):
    words = prose(60, 21).split()
    texts = {110: f"{prose(40, 22)} {' '.join(words)}", 120: f"{' '.join(words)} {prose(40, 23)}"}
    _, places = passages.seeds(passages.word_codes(texts[120].encode()))
    rows = [(i, " ".join(words[at : at + 5])) for i, at in enumerate(places.tolist()) if at <= 55]
    found = passages.shared_passages(spark.createDataFrame([*rows, *texts.items()], "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(120, 0, 60, 110, 40, 60, 60)]


@pytest.mark.parametrize(
    "article",
    [
        "<section class='intro'><p>{0}</p></section><section class='body'><p>{1}</p><p>{2}</p></section>",
        "<h1>{0}</h1><div class='text'><p>{1}</p><p>{2}</p></div>",
        "<h1>{0}</h1><div><div class='text'><p>{1}</p><p>{2}</p></div></div>",
    ],
)
def test_main_text_has_all_parts_of_an_article(article):
    parts = [prose(8, 31), prose(9, 32), prose(9, 33)]
    frame = "<body><nav>Home</nav><article>{}</article><div><a href='/'>{}</a></div><div>Imprint</div></body>"
    html = frame.format(article.format(*parts), prose(20, 34))
    path, _ = pages.best_container(html)
    assert path == "body article" and pages.text_below(html, path) == "\n".join(parts)


def test_main_text_of_pages(spark):
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div><div class='post-{0}'><h1>Title &amp; more</h1>"
        "<p>First <b>bold</b>\n part {0} of a text.<p>Second part.<script>x('</p>')</script></div>"
        "<div id='comments'><p>A reader's long remark about all of this text.</p></div><footer>(c)</footer></body></html>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(3)] + [(8, None, None), (9, "http://b.example", "")]
    found = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title & more\nFirst bold part {i} of a text.\nSecond part." for i in range(3)} | {8: "", 9: ""}


def test_toxicity_on_held_out_texts(spark, odd, none):
    # Made-up insults that stand for toxic language.
    rude = ["wretchling", "grubface", "mudbrained"]
    texts = [(i, " ".join([prose(40, i), *(random.Random(i).choices(rude, k=5) if i % 4 == 0 else []), prose(40, -i)])) for i in range(1, 600)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(table, model).collect()}
    right = [(scores[i] >= toxicity.REJECTED_FROM) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert toxicity.toxicity_scores(odd.drop("score"), model).filter("score BETWEEN 0 AND 1").count() == 10
    assert toxicity.without_toxic(none, model).columns == none.columns
    assert toxicity.fit_toxicity(table, labels.filter("false")) is None


def test_gradients_match_finite_differences(spark):
    counts = spark.createDataFrame([(w.encode(), 5) for w in WORDS[:50]] + [(b"", 3)], "word binary, n long")
    vocabulary = lm.Vocabulary(counts)
    draw = np.random.default_rng(3)
    weights = {k: (v + draw.normal(0, 0.1, v.shape)).astype(float) for k, v in lm.first_weights(vocabulary).items()}
    places = draw.integers(0, 51, (6, 4))
    before, after = places[:-1], places[1:]
    args = (vocabulary.inputs[before], vocabulary.classes[after], vocabulary.slots[after], np.ones((5, 4), bool), np.zeros((4, lm.HIDDEN)))
    grad, _ = lm.gradients(weights, *args)

    def loss():
        state, table = np.zeros((4, lm.HIDDEN)), weights["embedding"] @ weights["input"] + weights["input_bias"]
        total = 0.0
        for t in range(5):
            state = lm._step(table[args[0][t]], state, weights["state"])[0]
            total -= lm.log_probabilities(weights, state, args[1][t], args[2][t]).sum()
        return total / 20

    for name, at in (("state", (3, 40)), ("input", (2, 70)), ("class", (4, 0)), ("embedding", (int(args[0][0, 0]), 1))):
        kept = weights[name][at]
        weights[name][at] = kept + 1e-5
        up = loss()
        weights[name][at] = kept - 1e-5
        down = loss()
        weights[name][at] = kept
        assert grad[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-5)


def test_training_reads_every_word_of_long_texts(spark):
    text = " ".join(random.Random(1).choices(WORDS[:30], k=5000))
    table = spark.createDataFrame([(i, f"{text} last{i}") for i in range(4)], "doc_id long, text string")
    vocabulary, read = lm.Vocabulary(lm.count_words(table)), spark.sparkContext.accumulator(0)

    class Counting(lm._Learner):
        def read(self, texts, vocabulary):
            read.add(sum(len(t) - 1 for t in texts))
            return 1

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm, "_Learner", Counting)
        lm.train(table, vocabulary)
    assert read.value == vocabulary.tokens == 4 * 5002


def test_training_leaves_out_texts_that_have_ended(spark):
    counts = spark.createDataFrame([(w.encode(), 5) for w in WORDS[:50]] + [(b"", 3)], "word binary, n long")
    vocabulary, seen, found = lm.Vocabulary(counts), [], lm.gradients

    def counting(w, inputs, classes, slots, valid, state):
        seen.append((valid.size, valid.sum()))
        return found(w, inputs, classes, slots, valid, state)

    texts = [np.ones(n + 1, int) for n in (lm.STEPS * 20, *[lm.STEPS] * 7)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm, "gradients", counting)
        assert lm._Learner(lm.first_weights(vocabulary), 0.01).read(texts, vocabulary) == lm.STEPS * 27
    assert np.sum(seen, 0).tolist() == [lm.STEPS * 27] * 2


def test_many_texts_are_scored_side_by_side():
    def parts(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["doc_id", "text"])
        found = list(lm._portions(batch))
        assert sum(map(len, found)) == len(texts)
        return len(found)

    assert parts([b"a few words"] * 9000) == 1 and parts([]) == 0
    assert parts([b"long " * (1 << 20)] * 20) >= 4


def test_text_scores(spark, odd, none):
    rows = [(i, " ".join(f"{a} {a}x" for a in random.Random(i).choices(WORDS[:40], k=60))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.fit_and_score(table, table.filter("doc_id < 250")).toPandas()
    held_out = found[found.doc_id >= 250]
    assert held_out.score.sum() > held_out.base_score.sum() and (found.n_known == 121).all()
    assert lm.fit_and_score(odd, odd).filter("score <= 0 AND n_known = n_tokens").count() == 10
    assert lm.fit_and_score(none, none).count() == 0
