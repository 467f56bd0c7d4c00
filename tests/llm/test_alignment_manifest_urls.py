"""Token alignment, manifests and address templates on small made-up tables, against brute force."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from dabbaflow.llm import jobs, manifest, token_alignment, url_templates

#: Made-up documents: nulls, empty and blank texts, odd characters, strings of special tokens, repeated rows, very long ones.
TEXTS = [(1, "The quick brown fox isn't 1,500 years old."), (2, None), (3, ""), (4, " \n\t "), (5, "日本語 text é́ <s> 😀"), (6, "has a ▁ in it"), (7, "<|endoftext|> stays text"),
         (7, "<|endoftext|> stays text"), (None, "no key  here "), (8, " ".join(f"w{n * n % 977},it's" for n in range(9000))), (9, "x" * 70000 + " end of it"),
         (10, "long ▁ " + "word " * 15000), (11, "漢字かな" * 6000 + " a b c " * 3000 + "\xa0 é \n z")]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files():
    return file("byte_bpe_50k.json"), file("piece_bpe_32k.model")


def brute_alignment(own, text):
    """Groups and links of one text from the library's own ids."""
    library_a, library_b = tokenizers.Tokenizer.from_file(file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    library_a.encode_special_tokens = True
    a, b = library_a.encode(" " + text, add_special_tokens=False).ids, library_b.encode(text)
    bytes_a, bytes_b = [own.bytes_a[n] for n in a], [own.bytes_b[n] for n in b]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return [], Counter()
    spans = []
    for ids, parts in ((a, bytes_a), (b, bytes_b)):
        at, found = 0, []
        for n, part in zip(ids, parts):
            found.append((at, at + len(part), n))
            at += len(part)
        spans.append(found)
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups, links, i, j = [], Counter(), 0, 0
    for end in ends:
        own_a, own_b = [], []
        while i < len(spans[0]) and spans[0][i][1] <= end:
            own_a.append(spans[0][i])
            i += 1
        while j < len(spans[1]) and spans[1][j][1] <= end:
            own_b.append(spans[1][j])
            j += 1
        groups.append(([x[2] for x in own_a], [x[2] for x in own_b]))
        links.update((x[2], y[2]) for x in own_a for y in own_b if x[0] < y[1] and y[0] < x[1])
    return groups, links


def test_alignment_equals_brute_force_for_short_and_long_texts(spark, files):
    own = token_alignment.Aligner(*files)
    expected = [(k, *brute_alignment(own, t or "")) for k, t in TEXTS]
    totals = sum((links for _, _, links in expected), Counter())
    most = defaultdict(int)
    for (_, b), n in totals.items():
        most[b] = max(most[b], n)
    want = Counter()
    for key, groups, links in expected:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want[(key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
              sum(n for p, n in links.items() if totals[p] == most[p[1]]), sum(n * totals[p] for p, n in links.items()), text)] += 1
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({c: F.lit(c) for c in ("key", "row", "part", "pairs")})
    aligned = token_alignment.align(docs, *files, range_bytes=5000)
    got = token_alignment.with_link_counts(jobs.written(aligned, "aligned-test")).collect()
    assert Counter((r["key"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"].rstrip(";")) for r in got) == want
    assert token_alignment.with_link_counts(jobs.written(token_alignment.align(docs.limit(0), *files), "aligned-none")).count() == 0


def test_joining_fragments_is_associative(files):
    own = token_alignment.Aligner(*files)
    data = (" It's hardly a tokenization-unfriendly sentence, supercalifragilistic 12345678 words, " * 3).encode()
    parts = [own.fragment(data[first:last].decode(), low - first, high - first) for first, low, high, last in token_alignment.ranges(data, 7)]
    assert any(p.groups is None for p in parts) and any(p.tail_a or p.tail_b for p in parts)
    left = parts[0]
    for part in parts[1:]:
        left = left + part
    right = parts[-1]
    for part in parts[-2::-1]:
        right = part + right
    whole = own.align(*(ids for ids, in own.encode([data.decode()])[:2]))[3]
    assert left.closed() == right.closed() == whole and not left.tail_a and not left.tail_b


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes):
    """The root of a list of digests, and for each leaf the (before, after) of every level."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[n : n + 8] for n in range(0, len(nodes), 8)]
        for leaf, at in enumerate(where):
            run = runs[at // 8]
            paths[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes, where = [sha(*run) for run in runs], [at // 8 for at in where]
    return nodes[0], paths


def test_manifest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEAVES", 64)
    rows = [(n * 7 % 1009, f"Text {n}" if n % 5 else None, ["en", "de", None, "en", "fr\u00e9"][n % 5] if n < 990 else "xx") for n in range(991)] + [(None, "", "en"), (3, "again", "en"), (3, "again", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(c) for c in ("tree", "row", "place", "digest")})
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = defaultdict(list)
    for key, text, lang in rows:
        groups[lang].append((key is not None, key or 0, sha(field(key), field(text)), key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: brute_tree([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    root, upper = brute_tree([inner[g][0] for g in names])
    want = Counter()
    for g, top in zip(names, upper):
        for (_, _, leaf, key), path in zip(sorted(groups[g], key=lambda x: x[:3]), inner[g][1]):
            want[(key, g, leaf, inner[g][0], root, sha(*[a + b for a, b in path + top]))] += 1
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    proved = manifest.with_proofs(leaves, "lang", ["doc_id"])
    assert proved.columns == [*leaves.columns, "subroot", "root", "proof"]
    got = proved.select("doc_id", "lang", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), manifest.folded(F.col("leaf"), F.col("proof")).alias("again"),
                        manifest.folded(F.sha2(F.lit("forged"), 256), F.col("proof")).alias("forged")).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(r["again"] == root != r["forged"] for r in got)
    assert manifest.with_proofs(leaves.limit(0), "lang", ["doc_id"]).count() == 0
    (only,) = manifest.with_proofs(leaves.where("lang = 'xx'"), "lang", ["doc_id"]).collect()
    assert only["root"] == only["subroot"] == only["leaf"] and only["proof"] == []


def test_missing_nodes_complete_a_partition():
    assert manifest.missing_nodes(0, 99, 100) == []
    assert manifest.missing_nodes(9, 9, 20) == [(0, n) for n in (8, 10, 11, 12, 13, 14, 15)] + [(1, 0), (1, 2)]


def test_rules_hosts_and_paths(spark):
    urls = {"http://A.Example.COM/en/1?q=/x": ("a.example.com", "/en/1", "example.com/en/"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
            "x://sub.www.example.com/en/9#a": ("sub.www.example.com", "/en/9", "www.example.com/en/"), "https://notexample.com/en/": ("notexample.com", "/en/", "com/"), "http://com/": ("com", "/", "com/"),
            "http://com": ("com", "", None), "no scheme.com/": ("", "", None), "http://b.net?u=http://c.com/": ("b.net", "", None), "http://a.net/es/://x.com/": ("a.net", "/es/://x.com/", "net/es/"),
            "http://É.net/fr": ("É.net", "/fr", None), None: ("", "", None), "": ("", "", None)}
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "page_id long, bad int")
    got = url_templates.judge_urls(pages, labels, jobs.URL_RULES).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"]) for r in got) == [(n, *parts) for n, parts in enumerate(urls.values())]
    assert all(r["verdict"] == jobs.URL_RULES.get(r["rule"], "allow") for r in got)
    assert url_templates.judge_urls(pages.limit(0), labels, {}).count() == 0


def test_templates_reject_bad_branches_only(spark):
    # made-up addresses: one branch of a host is bad, one whole host is, and a third has too few labels to tell
    pages = [(n, f"http://mixed.org/{'casino' if n % 3 == 0 else 'news'}/{n}/title-{n}") for n in range(300)]
    pages += [(n, f"http://bad.org/{n % 2 and 'a' or 'b'}/{n}") for n in range(300, 380)] + [(n, f"http://new.org/x/{n}") for n in range(380, 550)] + [(550, "http://mixed.org/" + "deep/" * 3000), (7, pages[7][1])]
    bad = lambda n: int(n < 300 and n % 3 == 0 or 300 <= n < 380)
    labels = [(n, bad(n)) for n in range(380) if n % 2] + [(501, 1), (1, 0)]
    rows = spark.createDataFrame(pages, "page_id long, url string").repartition(3)
    got = url_templates.judge_urls(rows, spark.createDataFrame(labels, "page_id long, bad int"), {}).collect()
    assert len(got) == len(pages)
    by_key = {r["page_id"]: r for r in got}
    assert {n for n, r in by_key.items() if r["verdict"] == "block"} == {n for n in range(380) if bad(n)}
    assert by_key[3]["template"] == "/casino/*/*" and by_key[1]["template"] == "/news/*/*"


def test_variable_segments_are_those_that_few_pages_share(spark):
    random = [(n, "h.org", f"/{'ab'[n % 2]}/{n % 7}/x{n % 60}/{n}") for n in range(240)]
    rows = spark.createDataFrame(random, "row long, host string, path string")
    counts = Counter((d, s) for _, _, path in random for d, s in enumerate(path.strip("/").split("/")))
    want = {n: "".join("/" + (s if counts[d, s] >= url_templates.SHARED_BY else "*") for d, s in enumerate(path.strip("/").split("/"))) for n, _, path in random}
    assert {r["row"]: r["template"] for r in url_templates._with_templates(rows).collect()} == want
    assert re.fullmatch("/[ab]/[0-6]/[*]/[*]", want[0])
