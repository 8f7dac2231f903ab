"""Corpus operators against brute force, round trips and the tokenizers' own libraries, on rows made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tillflow.llm import (byte_pairs, components, fingerprints, likelihood, neighbours, packing, pages, personal_data, quality,
                          queries, repeats, token_counts)

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ALPHABET = ["a", "b", "th", "er", "ing", " ", "  ", "\n", "é", "😀", "1", "0", "$", "-", "==", "梦", "　", "<s>"]
random.seed(3)
PASSAGE = "".join(random.choices("abcdefgh ", k=260))
LONG = "".join(random.choices("ijklmnop ", k=30_000))
#: Null, empty, blank, repeated, very long and ordinary texts; a null id, a repeated row and a clashing column.
ROWS = [(1, None), (2, ""), (3, " \n"), (4, "one two three four five"), (5, "one two three four five"), (5, "one two three four five"),
        (None, "no id " + PASSAGE), (7, "x" + PASSAGE + "y"), (8, LONG), (9, PASSAGE[:230] + "z"), (10, "ab" * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s1" if n % 2 else None, "clash") for n, (i, text) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string")


def texts(n):
    return ["".join(random.choices(ALPHABET, k=random.randint(0, 40))) for _ in range(n)] + ["a" * 500, "=" * 300 + " " * 40 + "x"]


def test_encoding_equals_the_library_and_decodes_back():
    ours = byte_pairs.BytePairs.load(f"{FOLDER}/byte_bpe_50k.tiktoken")
    theirs = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ours.ranks, special_tokens={})
    for text in texts(3000):
        ids = ours.encode(text)
        assert list(ids) == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


@pytest.mark.parametrize("chunk", [5, 1 << 16])
def test_counts_equal_the_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    path = f"{FOLDER}/piece_bpe_32k.model"
    ours, theirs = token_counts.TokenCounter.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts(3000):
        assert ours.count(text) == len(theirs.encode(text)), text


def test_linked_fingerprints_equal_all_pairs():
    rng = np.random.default_rng(1)
    codes = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300, dtype=np.uint64), np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))]))
    codes = codes[np.argsort(fingerprints.gray_rank(codes))]
    want = np.arange(len(codes))
    for i in range(len(codes)):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 4)
        fingerprints.unite(want, np.full(len(near), i), near)
    assert (fingerprints.linked(np.zeros(len(codes), int), codes, 4) == want).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components.components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_near_duplicates_keep_one_of_each_group(docs):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in fingerprints.near_duplicates(docs).collect()}
    assert found[1, "0" * 16] == found[2, "0" * 16] == found[3, "0" * 16] == 1
    kept = fingerprints.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "4", "None", "7", "8", "9", "10"])


def test_longest_previous_factors_equal_brute_force():
    shared = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for text in ["".join(random.choices("ab", k=n)) for n in range(60)] + ["a" * 50, "ab" * 30, "abcab" * 9]:
        order = sorted(range(len(text)), key=lambda at: text[at:])
        lengths, sources = repeats.previous_factors(order, [shared(text[a:], text[b:]) for a, b in zip(order, [len(text), *order])])
        for rank, at in enumerate(order):
            assert lengths[rank] == max((shared(text[at:], text[i:]) for i in range(at)), default=0)
            source = order[sources[rank]]
            assert not lengths[rank] or (source < at and shared(text[at:], text[source:]) == lengths[rank])


@pytest.mark.parametrize("group", [repeats.GROUP, 0])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_equal_brute_force(monkeypatch, docs, keep_first, group):
    monkeypatch.setattr(repeats, "GROUP", group)  # 0: every anchor counts as very common
    places = {}
    data = [((-1 if i is None else i), n, (text or "").encode()) for n, (i, text) in enumerate(ROWS)]
    for i, n, text in data:
        for at in range(len(text) - 199):
            places.setdefault(text[at:at + 200], []).append((i, n, at))
    want = []
    for i, n, text in data:
        gone = {b for at in range(len(text) - 199) for found in [places[text[at:at + 200]]]
                if (min(found) != (i, n, at) if keep_first else len(found) > 1) for b in range(at, at + 200)}
        left = bytes(b for at, b in enumerate(text) if at not in gone)
        want.append((i, len(text), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(left).hexdigest()))
    got = [(-1 if r[0] is None else r[0], *r[1:]) for r in map(tuple, repeats.digests(docs, keep_first=keep_first).collect())]
    assert sorted(got) == sorted(want)


def test_documents_keep_their_columns_without_repeats(docs):
    clashing = docs.withColumns({name: F.lit(name) for name in ("key", "anchor", "content", "start", "size", "n")})
    cut = repeats.remove_repeats(clashing)
    assert cut.columns == clashing.columns and cut.count() == len(ROWS)
    assert {row.doc_id: row.text for row in cut.collect()}[9] in (PASSAGE[:230] + "z", PASSAGE[229:230] + "z", "z")


def test_rules_find_a_planted_threshold():
    import pandas as pd
    rows = pd.DataFrame({"f_a": np.random.default_rng(2).random(3000), "f_b": np.random.default_rng(3).random(3000)})
    reject = ((rows.f_a > 0.8) & (rows.f_b < 0.5)).to_numpy()
    rules = quality.learn_rules(rows, reject, ["f_a", "f_b"])
    found = np.logical_or.reduce([quality._covered(rule, rows) for rule in rules])
    assert (found == reject).mean() > 0.97


def test_quality_counts_and_base_rule(spark, docs):
    assert quality.counts("a b c a b c d\n\nx #\nx #")[:5] == (11, 11, 2, 1, 6)
    judged = quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(judged) == len(ROWS) and all(r.kept != r.base_failed for r in judged)


def test_personal_data_is_found_and_masked(spark):
    # Invented contact data and the usual test numbers.
    text = "é mail a.b@c.example.com, ip 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, +1 (555) 010-9999, iban GB82 WEST 1234 5698 7654 32."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1 " * 5000)], "doc_id int, text string")
    one, two, three = personal_data.personal_data(docs).orderBy("doc_id").collect()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 1, 1)
    spans = [s.split(":") for s in one.spans.split(",")]
    assert [text[int(a):int(b)] for _, a, b in spans] == ["a.b@c.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "GB82 WEST 1234 5698 7654 32"]
    assert two.spans == three.spans == ""
    masked = docs.select(personal_data.masked(F.col("text"))).collect()
    assert masked[0][0].startswith("é mail [EMAIL], ip [IP] or 10.0.0.999, card [CARD], [PHONE], iban [IBAN]") and masked[1][0] is None


def found_in(spark, texts):
    """What personal data each text has."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = [r.spans.split(",") if r.spans else [] for r in personal_data.personal_data(docs).orderBy("doc_id").collect()]
    return [[text[int(a):int(b)] for _, a, b in (s.split(":") for s in found)] for text, found in zip(texts, spans)]


def test_spans_equal_plain_rules(spark):
    """Emails, addresses, cards and phone numbers as plain Python finds them, sorted by start, then kind."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(part) <= 255 for part in m.split("."))),
             "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    rng = random.Random(6)
    # Invented addresses and numbers, some of several kinds at one place.
    parts = ["1.2.3.4", "@example.com", "4111 1111 1111 1111", "+49 30 1234567", " ", ".", "7", "a", "é", "😀", "300.1.1.1", "\n", "+"]
    texts = ["1.2.3.4@example.com", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in personal_data.personal_data(docs).collect():
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0]))
        listed = ",".join(span for _, _, span in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (texts[row.doc_id], listed, row.spans)


def test_account_numbers_end_where_their_country_says(spark):
    # The usual test numbers.
    german, belgian = "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034"
    texts = [f"IBAN {german} BIC COBADEFFXXX", "DE89370400440532013000 EUR 500", f"{german} {belgian} 12", f"BE12 {german}", f"{german}1", "DE88370400440532013000"]
    assert found_in(spark, texts) == [[german], ["DE89370400440532013000"], [german, belgian], [german], [], []]


def test_context_counts_on_both_sides_and_for_a_whole_list(spark):
    # Invented numbers.
    many = [f"{n}-45-6789" for n in range(100, 130)]
    listed = ", ".join(many)
    texts = ["SSN: 123-45-6789, 987-65-4321", "123-45-6789 (SSN)", f"Social security numbers: {listed}", f"{listed} (SSN)", listed,
             "SSN 123-45-6789" + " " * 100 + "987-65-4321"]
    assert found_in(spark, texts) == [["123-45-6789", "987-65-4321"], ["123-45-6789"], many, many, [], ["123-45-6789"]]


def test_packing_places_every_token_and_respects_conflicts(spark):
    rows = [(i, random.randint(0, 250), f"s{i % 7}" if i % 3 else None, i // 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, n_tokens long, source string, cluster long")
    packed = packing.pack(docs, capacity=100, group=100).collect()
    assert sum(r.length for r in packed) == sum(r[1] for r in rows)
    for _, group in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        group = list(group)
        assert all(a.offset + a.length == b.offset for a, b in itertools.pairwise(group)) and group[-1].offset + group[-1].length <= 100
        for column in (2, 3):
            held = [rows[r.doc_id][column] for r in group if rows[r.doc_id][column] is not None]
            assert len(held) == len(set(held))


def test_near_copies_share_no_sequence(spark, tmp_path):
    words = [f"word{n}" for n in range(400)]
    # Copies with one word changed or one more blank, without an id too.
    texts = [" ".join([*words[:n * 20], f"other{n}", *words[n * 20 + 1:]]) + " " * n for n in range(10)]
    rows = [(n if n < 7 else None, text, f"s{n}") for n, text in enumerate(texts)] + [(50, "something else", "t")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert len(packed) == 11 and len({r.sequence_id for r in packed if r.doc_id != 50}) == 10


def test_lengths_for_packing_equal_the_encoder(spark, docs):
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(20, "a" + " " * 1_000_000 + "b"), (21, "x" * 50_000)], "doc_id long, text string"))
    ours = byte_pairs.BytePairs.load(f"{FOLDER}/byte_bpe_50k.tiktoken")
    found = packing.token_lengths(more.withColumn("copy", F.col("text")), keep=("copy",)).collect()
    assert len(found) == len(ROWS) + 2 and all(r.n_tokens == len(ours.encode(r["copy"] or "")) for r in found)


def test_segmentations_add_up():
    logs = {"▁": math.log(0.5), "▁a": math.log(0.5), "a": math.log(0.25), "b": math.log(0.25), "ab": math.log(0.25), "": math.log(0.25)}
    assert math.isclose(math.exp(likelihood.forward(likelihood.Pieces(logs).lattice("ab"))[-1]), 0.5 * 0.25 ** 2 + 0.5 * 0.25 + 0.5 * 0.25)


def test_likelihood_equals_all_segmentations():
    rng = random.Random(8)
    pieces = ["▁", "▁a", "a", "b", "ab", "aba", "ba", "c", "abcabcabcabcabcabc"]
    logs = {piece: math.log(rng.random()) for piece in pieces} | {likelihood.byte(value): -3.0 for value in range(256)} | {"": -1.0}

    def every(text):
        """Weights of all ways to build a text, one by one."""
        if not text:
            return [0.0]
        ways = [logs[piece] + rest for piece in pieces if text.startswith(piece) for rest in every(text[len(piece):])]
        return ways if text[0] in pieces else ways + [-3.0 * len(text[0].encode()) + rest for rest in every(text[1:])]
    for word in ["", "a", "abab", "abcab", "aéb", "ababab", "abc" * 6]:
        want = math.log(sum(map(math.exp, every("▁" + word))))
        assert math.isclose(likelihood.forward(likelihood.Pieces(logs).lattice(word))[-1], want), word


def test_likelihood_of_odd_rows(docs):
    scored = likelihood.score_texts(docs).collect()
    assert len(scored) == len(ROWS)
    assert all(math.isfinite(r.score) and r.score < 0 and r.n_known <= r.n_tokens for r in scored)


def test_main_text_leaves_boilerplate_out(spark):
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>Cookies</div><article class='post-12'><header><h1>Title</h1></header><p>One &amp; <b>two</b>\n three<p>Four &lt;5"
            "<form>Mail</form><div class='comments'><p>First!</p></div></article><aside>More</aside><footer>End</footer>")
    rows = spark.createDataFrame([(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", "plain")], "page_id int, url string, html string")
    found = {r.page_id: r for r in pages.extract(rows).collect()}
    assert found[1].text == "Title\n\nOne & two three\n\nFour <5" and found[1].n_chars == len(found[1].text)
    assert found[2].text == "" and found[3].text == "plain"


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>{lead}</p><section class='body'><p>{body}</p></section></article><div><a href='/'>Other pages</a></div>",
    "<main><h1>Title</h1><section class='intro'>{lead}</section><section class='body w-1/2'>{body}</section></main><div><a href='/'>Other pages</a></div>",
    "<div class='post'><h1>Title</h1><div class='intro'>{lead}</div><div class='body w-1/2'>{body}</div></div><div><a href='/'>Other pages</a></div>"])
def test_main_text_is_the_whole_article(spark, page):
    lead, body = "lead " * 60, "body " * 1000
    # The second page has the host's path and a lead of its own.
    rows = [(1, "http://a.example/1", page.format(lead="", body=body)), (2, "http://a.example/2", page.format(lead=lead, body=body))]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {1: f"Title\n\n{body.strip()}", 2: f"Title\n\n{lead.strip()}\n\n{body.strip()}"}


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><h1>T</h1>{text}</article></div>",
    "<div id='main-with-ads'><p>{text}</p></div>",
    "<div class='widget'><p>{text}</p></div>",
    "<form id='page'><header><h1>Site</h1></header><div class='post'>{text}</div></form>",
    "<div class='banner-layout'><main>{text}</main></div>",
    "<article><div class='text social'>{text}</div></article>",
    "<main><div class='share'><article>{text}</article></div></main>"])
def test_marked_layout_around_the_text_is_no_boilerplate(page):
    text = "word " * 100
    html = "<body><nav><a href='/'>Home</a></nav>" + page.format(text=text) + "<div class='related'><article><h1>Other</h1>Teaser</article></div><footer>End</footer>"
    if "<article>" not in page:
        html = html.replace("<div class='related'><article><h1>Other</h1>Teaser</article></div>", "<div class='related'>Teaser</div>")
    assert pages.main_text(html, None).removeprefix("T\n\n") == text.strip()


def test_comments_longer_than_the_article_stay_out():
    comments = "<div class='comments'>" + "<article>First of all</article>" * 50 + "</div>"
    assert pages.main_text(f"<main><article><h1>Title</h1><p>A short text.</p></article>{comments}</main>", None) == "Title\n\nA short text."


def test_neighbours_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=8).tolist() for _ in range(900)] + [[1.0] * 8] * 20
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [math.nan] * 8), (None, [1.0] * 8), (5003, [None] + [1.0] * 7)]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), shard=400, block=10).collect()}
    data = np.array(vectors)
    for q in range(0, len(data), 50):
        score = np.einsum("d,vd->v", data[q], data) / (np.linalg.norm(data[q]) * np.linalg.norm(data, axis=1))
        score[q] = -2
        assert [got[q, k] for k in range(1, 6)] == np.lexsort((np.arange(len(data)), -score))[:5].tolist()
