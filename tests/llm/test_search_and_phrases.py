"""Ranked search, content quality and collocations against plain Python versions, on texts made up for the tests."""

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogflow.llm import benchmark, content, pages, phrases, ranking

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choice("abdeghilmnorstuvé") for _ in range(DRAW.randint(1, 6))) for _ in range(400)]


def prose(count, seed, common=60):
    draw = random.Random(seed)
    words = [draw.choice(WORDS[:common] if draw.random() < 0.6 else WORDS) for _ in range(count)]
    return "".join(w + draw.choice([" ", " ", " ", "  ", ", ", ". ", "\n"]) for w in words)


@pytest.fixture(scope="module")
def odd(spark):
    """Texts are null, empty, blank, equal, very long or without letters; extra columns have names the code uses too."""
    texts = [None, "", " \t\n", "...!!", "A b-a B_b", "A b-a B_b", "Ünï 中文 ❤ x\x00y\x1cz", prose(9000, 1), *(prose(i * 7, i) for i in range(60))]
    rows = [(i, text, [None, "en", "und"][i % 3]) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    return table.withColumns({c: F.lit("x") for c in ("key", "f", "term", "query", "score", "range", "terms", "block", "quality", "kept")})


# --- ranked search ----------------------------------------------------------------------


def best_by_hand(documents, items, first):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def split(text):
        return terms.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {i: Counter(split(text)) for i, text in documents if i is not None}
    total, all_terms = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + (90 * sum(c.values()) * total) // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                for t in set(split(text))
                if c[t]
            )
            scores += [(-score, i)] * (score > 0)
        found |= {(item, rank, i, -low) for rank, (low, i) in enumerate(sorted(scores)[:first], 1)}
    return found


@pytest.mark.parametrize("block, opened", [(1 << 20, 32), (200, 2)], ids=["one block", "many blocks"])
def test_ranking_finds_the_best_documents(spark, odd, monkeypatch, block, opened):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranking, "OPENED_AT_ONCE", opened)
    items = [(i, prose(5 + i, 500 + i)) for i in range(40)] + [(90, None), (91, ""), (92, "nowhere"), (93, "a B"), (94, "中文")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("term", F.lit(1))
    found = ranking.ranked_documents(odd, table, first=7).collect()
    documents = [(r["doc_id"], r["text"]) for r in odd.collect()]
    assert len(found) == len(set(found)) and set(map(tuple, found)) == best_by_hand(documents, items, 7)
    assert ranking.ranked_documents(odd.filter("false"), table).count() == 0
    assert ranking.ranked_documents(odd, table.filter("false")).count() == 0


def test_ranking_in_several_passes(spark, odd, monkeypatch):
    items = spark.createDataFrame([(i, prose(9, i)) for i in range(9)], "item_id long, text string")
    whole = sorted(ranking.ranked_documents(odd, items).collect())
    monkeypatch.setattr(ranking, "QUERIES_PER_PASS", 2)
    assert sorted(ranking.ranked_documents(odd, items).collect()) == whole


def test_packed_grid_keeps_every_cell():
    draw = np.random.default_rng(3)
    cells = np.unique(draw.integers(0, 37 * 500, 900))
    rows, columns, values = cells // 37, cells % 37, draw.integers(1, 10**6, len(cells))
    grid = ranking.Grid(ranking.pack_grid(rows, columns, values))
    nodes = np.zeros(len(cells), np.int32)
    for level in range(grid.depth - 1, -1, -1):
        inside = [values[(rows >> level + 1 == r >> level + 1) & (columns >> level + 1 == c >> level + 1)].max() for r, c in zip(rows, columns)]
        assert grid.maxima[nodes].tolist() == inside
        nodes = grid.below(nodes, (rows >> level & 1) * 2 + (columns >> level & 1))
    assert grid.maxima[nodes].tolist() == values.tolist() and len(set(nodes.tolist())) == len(cells)


# --- collocations -------------------------------------------------------------------------


def collocations_by_hand(rows, least, first):
    counts = {}
    for lang, text in rows:
        known = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            known[()] += len(words)
            known.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = set()
    for lang, known in counts.items():
        scored = []
        candidates = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and p in (q[: len(p)], q[-len(p) :])]
            if all(100 * b < 50 * a for b in longer):
                cuts = [(10**6 * a * a // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        ranked = enumerate(sorted(scored)[:first], 1)
        found |= {(lang, i, p.decode(), -a, left, right, known[()], -s) for i, (s, a, p, left, right) in ranked}
    return found


@pytest.mark.parametrize("shard", [1 << 21, 700], ids=["one shard", "many shards"])
def test_collocations_are_exact(spark, odd, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    few_words = [(100 + i, prose(150, i, common=9), ["en", "de"][i % 2]) for i in range(60)]
    odd = odd.unionByName(spark.createDataFrame(few_words, "doc_id long, text string, lang string"), allowMissingColumns=True)
    rows = [(r["lang"], r["text"]) for r in odd.collect()]
    for first in (2000, 20):
        found = phrases.collocations(odd, least=10, first=first).collect()
        assert len(found) > 30 and set(map(tuple, found)) == collocations_by_hand(rows, 10, first)
    assert phrases.collocations(odd.filter("false")).count() == 0


def test_united_automata_sum_their_weights():
    draw, automata, total = random.Random(5), [], Counter()
    for _ in range(6):
        counts = Counter(tuple(draw.choices([b"a", b"b", b"ab", b"c"], k=draw.randint(0, 3))) for _ in range(60))
        builder = phrases.Builder()
        for phrase in sorted(counts):
            builder.add(phrase, counts[phrase])
        automata.append(builder.finish())
        assert {p: w[-1] for p, w, _ in phrases.weighted_paths(automata[-1])} == counts
        total += counts
    united = {p: (w, longer) for p, w, longer in phrases.weighted_paths(phrases.union(automata))}
    assert list(united) == sorted(total)
    for phrase, (weights, longer) in united.items():
        assert weights == tuple(total[phrase[:n]] for n in range(len(phrase) + 1))
        assert longer == max((n for p, n in total.items() if len(p) == len(phrase) + 1 and p[:-1] == phrase), default=0)


# --- content quality -------------------------------------------------------------------------


def test_likeliest_labels_are_the_best_of_all():
    draw = np.random.default_rng(2)
    for steps in (1, 2, 7):
        field = content.LineField(draw.normal(size=(content.MEASURES, 2)), draw.normal(size=(2, 2)))
        lines = draw.normal(size=(steps, content.MEASURES))

        def score(labels):
            own = sum((lines[i] @ field.measures)[y] for i, y in enumerate(labels))
            return own + sum(field.after[a, b] for a, b in zip(labels, labels[1:]))

        every = list(itertools.product((0, 1), repeat=steps))
        assert tuple(field.labels(lines)) == max(every, key=score)
        log_all = math.log(sum(math.exp(score(y)) for y in every))
        mean, *slopes = content.likelihood(field, lines[None], np.array(every[-1])[None])
        assert mean == pytest.approx(score(every[-1]) - log_all)
        step = 1e-6
        moved = content.LineField(field.measures, field.after + np.array([[0, step], [0, 0]]))
        assert slopes[1][0, 1] == pytest.approx((content.likelihood(moved, lines[None], np.array(every[-1])[None])[0] - mean) / step, abs=1e-4)


def judged_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_content_is_told_from_menus(spark, odd):
    """Menus and shouting are made up; half of the texts serve for learning."""
    good = [prose(120, i) for i in range(80)]
    menus = ["\n".join(" | ".join(w.title() for w in random.Random(i * 50 + j).choices(WORDS, k=8)) for j in range(12)) for i in range(40)]
    loud = [prose(120, 900 + i).upper().replace(" ", "!! ") for i in range(40)]
    mixed = [prose(30, 70 + i) + "\n" + menus[i] for i in range(0, 40, 2)]
    table = spark.createDataFrame(enumerate(good + menus + loud + mixed), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)], "doc_id long, quality int")
    field = content.fit_lines(table, labels)
    kept = {r["doc_id"] for r in content.judged_texts(table, field).filter("kept").collect()}
    assert kept == set(range(80))
    found = content.judged_texts(odd, field).collect()
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    assert len(found) == len(texts) and all(tuple(r[1:7]) == judged_by_hand(texts[r["doc_id"]]) for r in found)
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert content.fit_lines(table, labels.filter("quality = 1")) is None
    assert content.judged_texts(odd.filter("false"), None).count() == 0


# --- benchmark passages with replaced words ----------------------------------------------------


def test_edited_benchmark_items_are_found(spark):
    """Items with up to one word in five replaced, at random places, in texts made up for the test."""
    draw, every = random.Random(8), [f"w{i}" for i in range(4000)]
    items, documents, exact = [], [], {}
    for i in range(240):
        words = draw.choices(every, k=draw.choice([12, 13, 15, 20, 30, 60]))
        edited = list(words)
        for at in draw.sample(range(1, len(words) - 1), draw.randint(0, len(words) // 5)):
            edited[at] = "other"
        before, after = (draw.choices(every, k=draw.randint(0, 30)) for _ in range(2))
        items.append((i, " ".join(words)))
        documents.append((i, " ".join(before + edited + after)))
        exact[i] = (len(before), len(words), sum(a == b for a, b in zip(words, edited)))
    items += [(900, "seven words stand here in a row"), (901, "six words are far too few")]
    documents += [(900, "so seven words stand here in a row today"), (901, "six words are far too few"), (902, "seven words stand there in a row")]
    table, bench = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark.benchmark_overlaps(table, bench).collect()
    found = {r["doc_id"]: (r["doc_start"], r["n_words"], r["n_equal"]) for r in rows}
    assert all(r["doc_id"] == r["item_id"] for r in rows) and found.pop(900) == (1, 7, 7)
    assert len(found) >= 0.99 * len(exact) and all(exact[i] == where for i, where in found.items())


# --- web pages ----------------------------------------------------------------------------------


def test_articles_keep_sections_with_telling_ids():
    """Pages made up for the test: an article's own headings and sections, and readers' comments in two languages."""
    parts = [prose(30, i).replace("\n", " ") for i in range(5)]
    page = (
        "<body><article><h1>A title</h1><p>{0}</p><h2 id='social-impact'>Impact on people</h2><p>{1}</p>"
        "<section id='related-work'><h2>Earlier work</h2><p>{2}</p></section><div class='share-buttons'>Share this</div>"
        "<div id='comments'><p>{3}</p></div></article><div class='komentarji'><p>{4}</p></div></body>"
    )
    html = page.format(*parts)
    blocks = ["A title", parts[0], "Impact on people", parts[1], "Earlier work", parts[2]]
    want = "\n".join(" ".join(block.split()) for block in blocks)
    assert pages.text_below(html, pages.best_container(html)[0]) == want


@pytest.mark.parametrize("unit", ["<div>x ", "<p x=\"1", "<a href=\"<div>text ", "<b", "<!x "])
def test_damaged_pages_take_time_in_proportion(unit):
    def seconds(size):
        begin = time.perf_counter()
        pages.best_container(unit * (size // len(unit)))
        return time.perf_counter() - begin

    assert seconds(400_000) < 8 * seconds(100_000) + 0.5


def test_phrases_of_very_frequent_words_are_counted_in_parts(spark, monkeypatch):
    """Made-up counts: the parts of a phrase have the same counts however its first word's phrases are dealt out."""
    phrases_ = {"a": 90, "b": 30, **{f"a w{i}": 4 for i in range(20)}, **{f"a w{i} b": 3 for i in range(20)}, "b a": 7}
    phrases_ |= {f"w{i}": 5 for i in range(20)} | {f"w{i} b": 4 for i in range(20)}
    frequent = spark.createDataFrame([("sl", p, n) for p, n in phrases_.items()], "lang string, phrase string, f long")
    found = []
    for often in (1, 50, 1000):
        monkeypatch.setattr(phrases, "OFTEN", often)
        found.append(sorted(tuple(r) for r in phrases.part_counts(frequent, False).distinct().collect()))
    assert found[0] == found[1] == found[2]
    assert ("sl", "a w7 b", 3, 90, 4, 0) in found[0] and ("sl", "b a", 7, 30, 0, 0) in found[0]
