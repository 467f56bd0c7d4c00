"""Corpus operations on small made-up texts, against brute force, exact round trips or plain expectations."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from dabbaflow.llm import (exact_copies, main_text, mixing, near_copies, nearest, packing, repeats, sharding, spot_signatures, token_counts, toxicity)
from dabbaflow.llm.token_transducer import TokenTransducer

LONG = " ".join(f"w{n * n % 977}" for n in range(6000))
PASSAGE = " ".join(f"shared{n}" for n in range(20))
#: Made-up documents: nulls, empty and blank texts, a very long one, ties, repeated rows and near copies.
DOCS = [(1, "The quick brown fox is a fox.", "a"), (2, None, "b"), (3, "", None), (4, " \n\t ", "a"), (5, LONG, "b"), (6, LONG + " end", "b"),
        (7, f"one {PASSAGE} two", "a"), (8, f"{PASSAGE} three", "c"), (9, "the quick Brown fox is a fox.", "c"), (9, "the quick Brown fox is a fox.", "c"),
        (None, "no key here", "a"), (11, "日本語 text é́ <s> 😀", None), (12, LONG, "a"), (13, "word", "a"), (14, "<|endoftext|> it's 1,500 m", "b")]
#: Names that the operations use inside must not clash with those of the input.
EXTRA = ["key", "node", "shard", "length", "target", "score", "part"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    return rows.withColumns({name: F.lit(name) for name in EXTRA}).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(docs, none):
    model = file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = Counter(map(tuple, token_counts.token_counts(docs, model).collect()))
    assert got == Counter((k, len((t or "").encode()), len(library.encode(t or ""))) for k, t, _ in DOCS)
    assert token_counts.token_counts(none, model).count() == 0


@pytest.mark.parametrize("pattern", ["a", "=", "abc", "abcdefg", "x1", "日本", "aab ="])
def test_tokens_of_very_long_words_equal_the_library_and_take_one_scan(pattern):
    model = file("piece_bpe_32k.model")
    text = pattern * (200_000 // len(pattern))
    transducer = TokenTransducer(model)
    begun = time.perf_counter()
    counts = transducer.count([text, "", "b" + text, text[:130]])
    assert time.perf_counter() - begun < 5
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert counts.tolist() == [len(library.encode(t)) for t in (text, "", "b" + text, text[:130])]


def test_repeated_spans_equal_brute_force(docs, none):
    low, first = -(2**63), {}
    texts = [(low if k is None else k, words(t)) for k, t, _ in DOCS]
    for key, own in texts:
        for n in range(len(own) - 12):
            run = tuple(own[n : n + 13])
            first[run] = min(key, first.get(run, key))
    expected = Counter()
    for key, own in texts:
        gone = {m for n in range(len(own) - 12) if first[tuple(own[n : n + 13])] < key for m in range(n, n + 13)}
        kept = " ".join(w for n, w in enumerate(own) if n not in gone)
        expected[(None if key == low else key, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    got = repeats.repeated_spans(docs)
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got.collect()) == expected
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_removed"] for r in got.collect())
    assert repeats.repeated_spans(none).count() == 0


def test_near_groups_equal_brute_force(docs, none):
    sets = [set(zip(w, w[1:])) or {tuple(w)} - {()} for w in (words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for _, t, _ in DOCS)]
    group = list(range(len(DOCS)))
    for _ in DOCS:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    least = defaultdict(list)
    for n, (key, _, _) in enumerate(DOCS):
        least[group[n]].append(-1 if key is None else key)
    expected = Counter((k, len(sets[n]), None if min(least[group[n]]) == -1 else min(least[group[n]])) for n, (k, _, _) in enumerate(DOCS))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_copies.near_groups(docs, 80, 2).collect()) == expected
    assert near_copies.near_groups(none).count() == 0
    assert near_copies.drop_near_copies(docs, 80, 2).columns == docs.columns


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").where("a != 40")
    assert {(r["node"], r["root"]) for r in near_copies.components(links).collect()} == {(n, 0 if n < 41 else 41) for n in range(61) if n not in (0, 41)}


def test_copies_keep_one_row_of_each_text(docs, none):
    got = exact_copies.mark_copies(docs).collect()
    sizes = Counter(t or "" for _, t, _ in DOCS)
    assert len(got) == len(DOCS) and sum(r["kept"] for r in got) == len(sizes)
    assert Counter(r["text_sha256"] for r in got) == Counter({hashlib.sha256(t.encode()).hexdigest(): n for t, n in sizes.items()})
    assert {r["keep_id"] for r in got if r["doc_id"] in (5, 12)} == {12}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)
    assert exact_copies.mark_copies(none).count() == 0
    assert not none.sparkSession.catalog.listTables(pattern="digests_*")


def test_digest_index_remembers_earlier_runs(spark, docs, tmp_path):
    folder = str(tmp_path / "index")
    first = exact_copies.DigestIndex(spark, folder, 4)
    exact_copies.mark_copies(docs.where("doc_id < 9"), first).count()
    first.close()
    second = exact_copies.DigestIndex(spark, folder, 4)
    again = exact_copies.mark_copies(docs.where("doc_id in (5, 13)"), second).collect()
    second.close()
    assert {(r["doc_id"], r["kept"]) for r in again} == {(5, False), (13, True)}


def test_mix_meets_water_levels(docs, none):
    got = mixing.mix_counts(docs).collect()
    size = Counter()
    for _, text, source in DOCS:
        size[source] += len(words(text))
    taken, target = Counter(), {}
    for row, source in [(r, s) for r in got for s in size if size[s] == r["source_size"]]:
        taken[source] += row["taken"]
        target[source] = row["target"]
        assert row["taken"] <= 2 * row["size"]
    assert math.isclose(sum(target.values()), min(1.5 * sum(size.values()), 2 * sum(size.values())))
    assert all(abs(taken[s] - target[s]) <= 3 for s in size)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    mixed_rows = mixed.select("doc_id", "text", "source").collect()
    assert {tuple(r) for r in mixed_rows} <= set(DOCS)
    for source in size:
        # whole documents only, so a source may be off by half of the longest at most
        longest = max(len(words(t)) for _, t, s in DOCS if s == source)
        assert abs(sum(len(words(r["text"])) for r in mixed_rows if r["source"] == source) - target.get(source, 0)) <= longest / 2 + 1
    assert mixing.mix_counts(none).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark, none):
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('ab ', int(1 + id % 700 % 97)) AS text", "'x' AS shard")
    rows = rows.unionByName(spark.range(3000, 6000).selectExpr("id AS doc_id", "repeat(chr(int(65 + id % 26)), int(1 + id % 500)) || id AS text", "'x' AS shard"))
    got = sharding.shard(rows, 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() < 1.05 * sizes.min()
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert sharding.shard(none).count() == 0
    # one text makes up half of all bytes: it is cut, though all its rows are alike, and nothing else is
    hot = rows.where("doc_id >= 3000").unionByName(spark.range(2000).selectExpr("7L AS doc_id", "repeat('x', 400) AS text", "'x' AS shard"))
    got = sharding.shard(hot, 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() < 1.05 * sizes.min()
    assert (got.groupby("text_crc32")["shard"].nunique() > 1).sum() == 1


def test_packed_pieces_are_those_of_the_tokenizer(docs, none):
    tokenizer, expected = tokenizers.Tokenizer.from_file(file("word_bpe_49k.json")), Counter()
    for key, text, _ in DOCS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.update((key, n // 512, n, len(ids[n : n + 512]), zlib.crc32(ids[n : n + 512])) for n in range(0, len(ids), 512))
    got = packing.pack(docs, file("word_bpe_49k.json"), 512).collect()
    assert Counter(tuple(r)[:5] for r in got) == expected
    filled = Counter()
    for row in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 512 and len(filled) <= -(-sum(filled.values()) // 512) + 1
    assert packing.pack(none, file("word_bpe_49k.json")).count() == 0


def test_configurations_cover_a_histogram_exactly_and_beat_best_fit():
    histogram = {1100: 10_000, 1400: 10_000, 900: 10_000, 2700: 3_000}
    plan, covered = packing.configurations(histogram, 4096), Counter()
    for times, counts in plan:
        assert sum(n * c for n, c in counts.items()) <= 4096
        covered.update({n: times * c for n, c in counts.items()})
    assert covered == histogram
    assert sum(t for t, _ in plan) < sum(t for t, _ in packing.best_fit(histogram, 4096))


def test_the_program_places_most_pieces_of_a_broad_histogram():
    random = np.random.default_rng(3)
    histogram = Counter(np.minimum(random.lognormal(6, 1, 60_000).astype(int) + 1, 4096).tolist())
    planned, left = packing.program(histogram, 4096)
    assert len(histogram) > 2000 and sum(left.values()) < 60_000 / 3
    plan, covered = packing.configurations(histogram, 4096), Counter()
    for times, counts in plan:
        assert sum(n * c for n, c in counts.items()) <= 4096
        covered.update({n: times * c for n, c in counts.items()})
    assert covered == histogram
    assert sum(t for t, _ in plan) <= 1.0005 * sum(t for t, _ in packing.best_fit(histogram, 4096)) + 1


def test_nearest_examples_equal_brute_force():
    random = np.random.default_rng(5)
    vectors = [{int(t): int(c) for t, c in zip(random.choice(40, 4, False), random.integers(1, 5, 4))} for _ in range(500)]
    index = nearest.BlockMaxIndex(vectors, random.uniform(1, 5, 40))
    full = np.zeros((500, 40))
    for n, vector in enumerate(vectors):
        for term, weight in index.weights(vector):
            full[n, term] = weight
    for vector, cosines in zip(vectors[:50], full @ full.T):
        assert np.allclose([c for _, c in index.nearest(vector, 7)], np.sort(cosines)[::-1][:7])


def test_toxicity_finds_held_out_texts(spark, docs, none):
    # made-up texts, every fifth with a made-up insult
    text = "concat_ws(' ', transform(sequence(1, 60), x -> concat('word', hash(id, x) % 500)), if(id % 5 = 0, 'you grumblefink', 'you friend'))"
    rows = spark.range(600).selectExpr("id AS doc_id", f"{text} AS text")
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, labels).collect()}
    assert all((scores[n] >= 0.7) == (n % 5 == 0) for n in range(600))
    odd = toxicity.score_toxicity(docs, labels).collect()
    assert len(odd) == len(DOCS) and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_toxicity_follows_how_dense_telling_words_are(spark):
    # made-up texts: toxic ones are short and full of a made-up insult, some long clean ones hold it as often
    filler = "concat_ws(' ', transform(sequence(1, if(id % 5 = 0, 60, 900)), x -> concat('word', hash(id, x) % 500)))"
    rows = spark.range(600).selectExpr("id AS doc_id", f"concat({filler}, if(id % 5 = 0 OR id % 4 = 1, ' grumblefink grumblefink grumblefink', '')) AS text")
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, labels).collect()}
    assert all((scores[n] >= 0.7) == (n % 5 == 0) for n in range(600))


def test_main_text_leaves_page_furniture_out(spark):
    prose = "Many words of prose stand here, more than any menu has. " * 4
    page = (f"<html><head><title>t</title><script>var a='<p>'</script></head><body><div class='site-header'><a href=/>Home</a></div><nav><ul><li><a>x</a></ul></nav>"
            f"<div class='post'><h1>Caf&eacute;\n talk</h1><p>{prose}<p><b>{prose}<br>last</b><form>mail</form></div><div class='comments'><p>First!</p></div><footer>&copy;</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "only text &amp; more"), (4, "<nav><a>x</a></nav>")], "page_id long, html string")
    got = Counter(map(tuple, main_text.extract_main_text(rows.withColumn("text", F.lit(1))).collect()))
    assert got == Counter([(1, f"Café talk {prose}{prose}last"), (2, ""), (3, ""), (4, "only text & more"), (4, "")])


def test_main_text_keeps_sections_and_titles_named_like_page_furniture():
    prose = "Many words of prose stand here, more than any menu has. " * 4
    body = f"<p>{prose}</p><h2 id='related-work'>Related work</h2><p>{prose}</p><h2 id='search'>Search</h2><section id='discussion'><p>{prose}</p></section><div class='ad'>Buy</div>"
    want = f"Title {prose}Related work {prose}Search {prose}".strip()
    side = "<div class='sidebar'><p>Other news of the day.</p></div>"
    assert main_text.main_text(f"<body><article><div class='entry-header'><h1>Title</h1></div>{body}</article>{side}") == want
    assert main_text.main_text(f"<body><div class='post'><div class='entry-header'><h1><a href='/'>Title</a></h1></div><div class='text'>{body}</div></div>{side}") == want


@pytest.mark.parametrize("part", ["<p>{} <a href='/hidden-gems/x'>gems</a> end</p>", "<p>{} <a href='/x?class=ads'>gems</a></p>", "<p title='the hidden valley'>{} gems</p>", "<p data-id='share' aria-hidden=false>{} gems</p>"])
def test_main_text_reads_whole_attribute_names_only(part):
    prose = "Many words of prose stand here, more than any menu has. " * 4
    assert "gems" in main_text.main_text(f"<body><h1>Title</h1><p>{prose}</p>{part.format(prose)}</body>")


def test_main_text_keeps_an_article_inside_a_form():
    prose = "Many words of prose stand here, more than any menu has. " * 4
    search = "<form><input> Search here</form>"
    assert main_text.main_text(f"<body><form action='x'>{search}<div><h1>Title</h1><p>{prose}</p></div></form></body>") == f"Title {prose}".strip()


@pytest.mark.parametrize("start,end", [("<div>x", ""), ("<div>x", "</div>"), ("<!-- x", ""), ("<script ", ""), ("<a \"'>x", ""), ("<b>", "<div></div>"), ("<article><h1>x", ""), ("<div class=related>x", "</p>"), ("<div class=comments><main>x", "</i>")])
def test_main_text_takes_broken_pages_of_a_megabyte(start, end):
    times = 1_000_000 // len(start + end)
    begun = time.process_time()
    main_text.main_text(start * times + end * times)
    assert time.process_time() - begun < 20  # seconds; anything that grows with the square takes minutes


@pytest.mark.parametrize("page", ["<article>{}</article>{}", "<article>{}{}</article>", "<div class='post comments-open'>{}</div>{}", "<div class='page sidebar-left'><div>{}</div>{}</div>"])
def test_main_text_leaves_comments_out_however_long(page):
    # made-up comments of readers
    comments = "<section class='comments'>" + "<p>A reader says more than the article does, and at great length.</p>" * 20 + "</section>"
    assert main_text.main_text("<body>" + page.format("<h1>Title</h1><p>A short article of one plain sentence.</p>", comments)) == "Title A short article of one plain sentence."


def test_fingerprints_follow_the_text(docs, none):
    got = spot_signatures.compare_edited(docs).toPandas()
    assert len(got) == len(DOCS) and got["near_edited"].between(0, 1).all() and got["near_next"].between(0, 1).all()
    assert got[got.doc_id.isin([5, 12])]["fingerprint"].nunique() == 1
    ordered = sorted(DOCS, key=lambda d: (d[0] is not None, d[0] or 0))
    texts = [t or "" for _, t, _ in ordered]
    edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:] + texts[:1])]
    assert sorted(got["edited_sha256"]) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    assert spot_signatures.compare_edited(none).count() == 0


def test_fingerprints_cover_texts_without_common_words(spark):
    # made-up texts that begin alike: of a language without listed words, and of one without spaces
    start, rest = "kissa istuu", [" ".join(f"sana{n * k}" for n in range(1, 60)) for k in (1, 101)]
    signs = ["".join(chr(0x4E00 + n * k) for n in range(1, 60)) for k in (1, 101)]
    rows = [(1, f"{start} {rest[0]}"), (2, f"{start} {rest[1]}"), (3, f"{start} {rest[0]} loppu"), (4, f"日本{signs[0]}"), (5, f"日本{signs[1]}"), (6, f"日本{signs[0]}。")]
    spots = {r["doc_id"]: set(r["spots"]) for r in spot_signatures.with_spots(spark.createDataFrame(rows, "doc_id long, text string"), "text", "spots").collect()}
    assert all(len(s) > 5 for s in spots.values())
    assert len(spots[1] & spots[2]) <= 1 and len(spots[4] & spots[5]) <= 1
    assert len(spots[1] & spots[3]) >= len(spots[1]) - 1 and spots[4] == spots[6]


def test_near_pairs_of_fingerprints(spark):
    base = " ".join(f"the word{n} of item{n}" for n in range(50))
    rows = spark.createDataFrame([(1, base), (2, base + " the last"), (3, "the other is a text"), (4, base), (5, None)], "doc_id long, text string")
    assert {frozenset((r["key_a"], r["key_b"])) for r in spot_signatures.near_pairs(rows).collect()} == {frozenset((1, 2))}
