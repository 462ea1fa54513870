"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import itertools
import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from estatelens.llm import html_text, language_model, mixing, neighbours, packing, quality, simhash, substrings, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long, fp string, score double, key string, bin string, _row long, _fp long"


def _texts(n: int, seed: int = 1, words: int = 80) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    out: list[str | None] = []
    for i in range(n):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(1, words)))
        if i % 5 == 0:
            text += "\n" + passage + "\n" + text[:20]
        out.append(text)
    # Copies, a near copy, nothing, white space only, one long periodic text, and a repeated word.
    return [*out, out[0], out[0] + " x", None, "", " \n\t ", "a b c " * 3000, "word " * 60, None, "Tail  space "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 17 == 5 else i, t, None, f"s{i % 4}" if i % 7 else None, len(t or ""), i, "x", 1.0, "x", None, 7, 7) for i, t in enumerate(_texts(60))]
    return spark.createDataFrame([*rows, rows[3], rows[3]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return (text or "").encode().split()


def test_simhash_links_equal_brute_force(docs, empty):
    def slow(text):
        words = _words((text or "").encode().lower().decode())
        runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.select("doc_id", "text").collect()
    prints = [slow(r.text) for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, x in zip(rows, group) if x == g and r.doc_id is not None), default=None) for g in set(group)}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_fingerprints_at_two_bits_are_linked_whichever_bits_differ(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    flips = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base]
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in {*base, *flips}]
    rows = simhash.link_fingerprints(spark.createDataFrame(signed, "fp long"), 2).collect()
    component = {r.fp % 2**64: r.component for r in rows}
    assert all(component[a] == component[b] for a, b in zip(base, flips)) and len(set(component.values())) == 40


def test_repeated_passages_equal_brute_force(docs, empty):
    size = 6
    rows = docs.select("doc_id", "text").collect()
    windows = Counter(tuple(w[i : i + size]) for r in rows for w in [_words(r.text)] for i in range(len(w) - size + 1))
    want = Counter()
    for r in rows:
        words, gone = _words(r.text), set()
        for i in range(len(words) - size + 1):
            if windows[tuple(words[i : i + size])] > 1:
                gone.update(range(i, i + size))
        want[r.doc_id, len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    marked = substrings.mark_repeated_passages(docs, size, 3).select("doc.doc_id", "removed", "text").collect()
    assert Counter((r.doc_id, r.removed, b" ".join(_words(r.text))) for r in marked) == want
    cut = substrings.remove_repeated_passages(docs, 35)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_token_files_come_back_exactly(docs, empty, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/a", path)
    got = token_files.read_token_files(files).orderBy("start").collect()
    encoder = token_files.Tokenizer.from_file(path)
    ids = {(r.doc_id, tuple([*encoder.encode(r.text or "", add_special_tokens=False).ids, 0])) for r in docs.collect()}
    want = Counter((i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in ids)
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in got} == set(want) and len(got) == docs.count()
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)
    assert token_files.read_token_files(token_files.write_token_files(empty, f"file://{tmp_path}/b", path)).count() == 0


def test_texts_get_the_ids_of_the_library():
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = token_files.Tokenizer.from_file(path)
    special = "<|endoftext|>"
    texts = ["", special, f"a {special} b", f"a{special}{special}\nb", f" {special}", "<|endof text|>", "a  b ", "plain words, twice: plain words"]
    encoder = token_files.TextEncoder(library.to_str())
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert got[1] == [library.token_to_id(special)]


def test_new_pieces_reach_the_tokenizer_in_short_texts():
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, lengths = token_files.Tokenizer.from_file(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            lengths.extend(len(t.split()) for t in texts)
            return library.encode_batch_fast(texts, **options)

    encoder = token_files.TextEncoder(library.to_str())
    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{i}x" for i in range(3000)), "tab \tafter a space", "a\t b", "no-break \u00a0space", " ", "end\n", "\n\nstart"]
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert max(lengths) <= 256

    # Pieces that are met again stay known when the memory is full.
    encoder.MAX_PIECES = 10
    lengths.clear()
    for _ in range(3):
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts[:1])] == got[:1]
    assert not lengths


def test_a_token_file_reads_one_document_and_finds_damage(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    stream = io.BytesIO()
    out = token_files.TokenFileWriter(stream, "<u2")
    rows = [np.arange(i * 7 % 50, dtype="<u2") for i in range(40)]
    for i, ids in enumerate(rows):
        out.add(None if i == 3 else i, ids.tobytes())
    out.close()
    data = stream.getvalue()
    file = token_files.TokenFile(io.BytesIO(data), len(data))
    assert len(file.frames) > 5 and file[3][0] is None
    assert all((file[i][1] == rows[i]).all() for i in (39, 0, 17, 3))
    broken = bytearray(data)
    broken[int(file.starts[1]) - 1] ^= 255
    with pytest.raises((ValueError, token_files.zstandard.ZstdError)):
        token_files.TokenFile(io.BytesIO(bytes(broken)), len(data))[0]


def test_line_model_decodes_the_best_sequence():
    rng = np.random.default_rng(5)
    model = quality.LineModel(rng.normal(size=(quality.FEATURES, 2)), rng.normal(size=(2, 2)))
    for n in (1, 2, 7):
        x = rng.normal(size=(n, quality.FEATURES))
        scores = x @ model.weights

        def total(labels, scores=scores):
            return sum(scores[i, v] for i, v in enumerate(labels)) + sum(model.moves[a, b] for a, b in itertools.pairwise(labels))

        assert tuple(model.decode(x)) == max(itertools.product((0, 1), repeat=n), key=total)


def test_quality_counts_equal_brute_force(docs, empty):
    for r in docs.select("text").collect():
        text, words = r.text or "", _words(r.text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        want = [len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)]
        assert list(quality.text_counts(text.encode()).values()) == want
    judged = quality.judge_documents(docs, None)
    assert judged.count() == docs.count() and judged.where("n_words < 50 and kept").count() == 0
    assert quality.judge_documents(empty, None).count() == 0


def test_line_quality_learns_from_labels(spark, sf01):
    verdicts = quality.quality_verdicts(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("not base_failed")
    right = verdicts.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_mix_meets_targets_and_repeats(docs, empty):
    sized, mix = mixing.mix_sources(docs)
    taken = sized.join(mix.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left").na.fill(0, ["taken"]).cache()
    assert taken.where("taken > 2 * size").count() == 0 and taken.count() == docs.count()
    sums = taken.groupBy("doc.source").agg(F.sum("taken").alias("t"), F.first("target").alias("g"), F.first("source_size").alias("s")).collect()
    assert abs(sum(r.g for r in sums) - 1.5 * sum(r.s for r in sums)) < 1e-6
    assert all(abs(r.t - r.g) <= 0.02 * r.g + 5 and r.g <= 2 * r.s for r in sums)
    first, second = (Counter(map(tuple, mixing.mixed_documents(docs.repartition(n)).select("doc_id", "text").collect())) for n in (2, 5))
    assert first == second
    assert mixing.mixed_documents(empty).count() == 0


def test_tiny_sources_get_their_target_beside_a_huge_one(spark):
    rows = [(i, "word " * 500, "huge") for i in range(400)] + [(1000 + i, "a few words only", f"tiny{i}") for i in range(5)]
    sized, mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=16)
    mix = mix.cache()
    taken = sized.join(mix, "row", "left").groupBy("doc.source").agg(F.sum("words").alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 6 and all(r.taken == math.ceil(r.target) for r in taken)
    per_slot = mix.groupBy("slot").agg(F.sum("words").alias("n")).agg(F.max("n"), F.count("n"), F.max("slot")).first()
    assert per_slot[0] <= mixing.SLOT_WORDS and per_slot[1] >= sum(r.taken for r in taken) / mixing.SLOT_WORDS


def test_slots_are_ranked_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 64)
    sources = spark.createDataFrame([(0, 3000), (1, 2), (2, 1000)], "number long, words long")
    rows = mixing.slot_schedule(spark, sources, 3).orderBy("slot").collect()
    for number, needed in ((0, 1000), (1, 1), (2, 334)):
        ranks = [r["rank"] for r in rows if r.number == number]
        assert ranks[:needed] == list(range(needed)) and len(ranks) <= needed + 10
    assert len({r.slot for r in rows}) == len(rows)


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100), ("c", 890)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # Weights: a 3, b 1, c 2, NULL 3. a and NULL are full at 20 and 200; b and c share 2,780 as 1 to 2, which fills c at 1,780.
    assert got == pytest.approx({"a": 20, "b": 1000, "c": 1780, None: 200})


def test_bucket_edges_pad_least_and_batches_fit():
    lengths, counts = np.array([1, 2, 5, 9, 10, 30, 31]), np.array([5, 1, 7, 2, 2, 1, 9])

    def padding(edges):
        return sum(n * (min(e for e in edges if e >= x) - x) for x, n in zip(lengths, counts))

    best = min(padding((*c, 31)) for c in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padding(packing.optimal_edges(lengths, counts, 3)) == best
    assert packing.optimal_edges(lengths[:2], counts[:2], 5) == [1, 2]


def test_packing_keeps_every_row_within_budget(docs, empty):
    packed = packing.pack_documents(docs, "n_chars", 4, 500)
    assert packed.columns == [*docs.columns, "padded_length", "batch"]
    rows = packed.collect()
    assert len(rows) == docs.count() and all(r.n_chars <= r.padded_length for r in rows)
    batches = Counter(r.batch for r in rows)
    assert all(batches[r.batch] == 1 or batches[r.batch] * r.padded_length <= 500 for r in rows)
    assert packing.document_batches(empty).count() == 0


def test_language_model_counts_and_exact_base(docs, empty):
    training = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    rows = docs.collect()
    tokens = [[*(w.lower() for w in _words(r.text)), b"\n"] for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens) if r.doc_id is None or r.doc_id % 4 != 1 for w in t)
    n = sum(counts.values())
    want = sorted((r.row, len(t), sum(w in counts for w in t), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in t)) for r, t in zip(rows, tokens))
    scored = language_model.score_texts(docs, training).collect()
    got = sorted((r.doc.row, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    assert all(r.score < 0 for r in scored)
    assert language_model.score_texts(empty, training).count() == 0


def test_every_ngram_is_entered_and_found_in_a_filter_of_any_size(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_ENTRIES", 4)
    monkeypatch.setattr(language_model, "BROADCAST_BLOCKS", 1 << 12)
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    singles = language_model.ngram_counts(texts, pairs=False)
    blocks, power = language_model.fit_filter(texts, singles)
    assert power > language_model.LEAST_BLOCKS
    model = language_model._whole_filter(blocks, power, 1 << 33, 1)
    for counts in (singles, language_model.ngram_counts(texts, pairs=True)):
        rows = counts.toArrow()
        found, n = model.counts(rows["hash"].to_numpy().view(np.uint64)), rows["n"].to_numpy()
        assert (found >= n / 2).all() and np.mean(found <= 1.5 * n) > 0.99
    whole = {r.doc.row: r.score for r in language_model.score_texts(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "BROADCAST_BLOCKS", 1)
    spread = language_model.score_texts(docs, F.lit(True)).collect()
    assert len(spread) == docs.count() and {r.doc.row: r.score for r in spread} == pytest.approx(whole)


def test_a_spread_filter_gets_each_ngram_once_in_few_bytes(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(500)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").coalesce(1)
    whole = {r.doc.row: r.score for r in language_model.score_texts(docs, F.col("row") % 5 > 0).collect()}
    sent = []
    squeeze = language_model._squeezed
    for numbers in (np.sort(np.array([rng.getrandbits(44) for _ in range(200_000)], np.uint64)), np.ones(200_000, np.uint32)):
        steps = np.diff(numbers, prepend=numbers.dtype.type(0)) if numbers.itemsize == 8 else numbers
        sent.append(len(squeeze(steps)))
        assert (language_model._unsqueezed(pa.scalar(squeeze(steps)), numbers.dtype) == steps).all()
    assert sum(sent) < 4 * 200_000
    monkeypatch.setattr(language_model, "BROADCAST_BLOCKS", 0)
    monkeypatch.setattr(language_model, "PACK_BYTES", 1 << 18)
    spread = {r.doc.row: r.score for r in language_model.score_texts(docs, F.col("row") % 5 > 0).collect()}
    assert spread == pytest.approx(whole, rel=1e-3)


def test_language_model_beats_single_tokens_on_held_out_texts(spark, sf01):
    held = language_model.language_model_scores(spark, sf01).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


PAGE = """<html><head><title>No</title><script>x("<p>no</p>")</script></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a>Menu</a></ul></nav><div class="cookie-notice">Accept</div><main><article><header><h1>A &amp; B</h1></header>
<p>One <b>bold</b>
 word<br>and &lt;more&gt;<p>Two<!-- no --><div class="ad">Buy</div><form>Name <input></form><p title="a > b">Three
<section id="comments"><p>Me too</p></section></article></main><aside>Side</aside><footer>End"""


def test_page_text(spark):
    rows = [(1, "http://a.example/x", PAGE), (2, None, None), (3, "odd", ""), (4, "http://b.example", "plain &eacute; text"), (4, "http://b.example", "</p><b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.main_text(pages).collect())
    assert got[0][1] == "A & B\nOne bold word and <more>\nTwo\nThree"
    assert [g[1] for g in got[1:3]] == ["", ""] and (4, "plain é text", 12) in got
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_repeated_blocks_without_known_names_are_left_out(spark):
    page = "<body><div class='x1'>Our offers of the day</div><div class='x2'>Story number {0} tells of {0} things</div></body>"
    pages = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(30)], "page_id long, url string, html string")
    assert {r.text for r in html_text.main_text(pages).collect()} == {f"Story number {i} tells of {i} things" for i in range(30)}


def test_contents_outweigh_names(spark):
    story = "Story number {0} tells at some length of {0} things"
    pages = {
        "wrapped": "<body class='has-sidebar'><div class='post'>" + story + "</div></body>",
        "named": "<body><div class='page menu-open'><div class='post'>" + story + "</div><div class='menu'>Home {0}</div></div></body>",
        "notice": "<body><article><div class='x7'>Read our terms</div><p>" + story + "</p></article></body>",
        "copies": "<body><article><p>One story on all pages</p></article><nav>{0}</nav></body>",
        "comments": "<body><article><p>Short {0}</p></article><div class='comments'>" + story + "</div></body>",
    }
    rows = [(i, f"http://{host}/", page.format(i)) for host, page in pages.items() for i in range(30)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {"copies": "One story on all pages", "comments": "Short {0}"}
    assert {(r.url, r.page_id): r.text for r in found} == {(f"http://{h}/", i): want.get(h, story).format(i) for h in pages for i in range(30)}


def test_contents_of_a_site_are_counted_once(spark):
    blocks = spark.createDataFrame([("a", 1, 1.0, 2, 3)], "host string, style long, presentation double, content long, story long")
    low = html_text.unimportant(blocks)
    # Only the number of pages is still taken from the blocks.
    assert low._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_nearest_vectors(spark, sf01):
    data = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in data.collect()]
    found = neighbours.nearest_vectors(data, "vec_id % 20 = 0").collect()
    got, hits, total = {(r.query_id, r.vec_id): r.score for r in found}, 0, 0
    for i, v in rows:
        if i % 20 == 0:
            near = sorted((math.dist(v, w), j) for j, w in rows if j != i)[:10]
            hits, total = hits + sum((i, j) in got for _, j in near), total + 10
            assert all(got[i, j] == pytest.approx(d) for d, j in near if (i, j) in got)
    assert hits >= 0.9 * total


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.5], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], None, [1.0], []]
    data = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(data, "vec_id >= 0").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 0.5), (1, 1, 0, 0.0), (1, 2, 2, 0.5), (2, 1, 0, 0.5), (2, 2, 1, 0.5)]
    assert neighbours.nearest_vectors(data.limit(0), "true").count() == 0


def test_notices_go_and_stories_stay(spark):
    # Made-up hosts: one has its notice inside the article, the other has four notices and no article element.
    notice = "".join(f"<p>Read notice {k} of this site</p>" for k in range(4))
    rows = [(i, "http://one.example/a", f"<article><h1>Day {i}</h1><p>Story {i} begins</p><p>Please be kind</p><p>Story {i} ends</p></article>") for i in range(30)]
    rows += [(100 + i, "http://two.example/a", f"<body>{notice}<p>Only story {i} is here</p></body>") for i in range(30)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Day {i}\nStory {i} begins\nStory {i} ends" for i in range(30))
    assert all(found[100 + i] == f"Only story {i} is here" for i in range(30))


@pytest.mark.parametrize("piece", ["a <b ", "a <b \"", "a <!b ", "<a '>", "<script>", "<!--", "</p", "<p title=\""])
def test_broken_pages_are_read_once(piece):
    start = time.monotonic()
    html_text.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 5


def test_tags_with_quotes_and_scripts():
    page = "<p title='a > b'>One</p><script>if (a < b) '</p>'</script><p>Two <b>and</b> three</p><!-- <p>no</p> --> <i class=x>end"
    assert [b[2] for b in html_text.page_blocks(page)] == ["One", "Two and three", "end"]


def test_kept_text_hash(spark, sf001):
    row = substrings.passage_removals(spark, sf001).where("n_removed = 0 and n_words > 0").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(b" ".join(_words(text))).hexdigest() and row.n_words == len(_words(text))
