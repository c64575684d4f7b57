"""Small hand-made tables against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from clickfeed.llm import (
    contamination, dedup, extraction, languages, merges, packing, quality, sharding, similar, toxicity,
)

SCHEMA = "doc_id long, text string, keep_id string, _hit int, sha int"  # columns with clashing names
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: nulls, blanks, copies, near copies, ties, a very long text."""
    base = words(1, 60)
    near = [re.sub(r"^(\S+ ){%d}" % k, f"new{k} ", base) for k in range(1, 5)]
    return [None, "", "  \n", "a", "A", "one two three", "one  two\tthree", base, base, base.upper(), *near,
            words(2, 60), words(3, 30_000), "é ü ß 日本 <|endoftext|>", "it's 'll  \n\n x", " \nfoo bar", "  \r\n \n x", words(4, 5), words(4, 5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (7, texts[7], "again", 0, 0), (None, texts[7], None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copies_match_brute_force(docs, texts, empty):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = dedup.copy_groups(docs).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = plain[7 if row["doc_id"] is None else row["doc_id"]]
        assert row["keep_id"] == plain.index(text)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["group_size"] == plain.count(text) + 2 * (text == plain[7])
    assert sum(row["kept"] for row in found) == len(set(plain))
    kept = dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({plain.index(t) for t in plain})
    assert dedup.copy_groups(empty).count() == dedup.drop_copies(empty).count() == 0


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def brute_components(texts):
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def test_similar_groups_match_brute_force(spark, docs, texts, empty):
    sizes, group = brute_components(texts)
    for row in similar.similar_groups(docs).collect():
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (sizes[row["doc_id"]], group[row["doc_id"]])
    assert similar.similar_groups(empty).count() == 0
    assert similar.keep_one_of_each(docs).columns == docs.columns


def test_similar_groups_of_many_edited_copies(spark):
    """Chains of edits around the limit, where most pairs of a group are not similar."""
    pick = random.Random(9)
    bases = [words(s, n).split() for s, n in ((21, 24), (22, 90), (23, 7), (24, 400))]
    made = []
    for _ in range(240):
        copy = list(pick.choice(bases))
        for _ in range(pick.randint(0, max(1, len(copy) // 14))):
            copy[pick.randrange(len(copy))] = words(pick.random(), 1)
        made.append(" ".join(copy))
    _, group = brute_components(made)
    rows = similar.similar_groups(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_only_the_first_of_equal_documents_is_compared(spark, monkeypatch):
    """Made-up copies in several partitions; one id has a copy and an edited text of another group."""
    bases = [words(s, 60) for s in (31, 32, 33)]
    made = [(k, bases[k % 3]) for k in range(30)] + [(40, bases[0]), (40, bases[1] + " more")]
    compared, compare = set(), similar._links_to_centres

    def watch(docs, rows, centre, info):
        compared.update(x for r in rows.select("doc_id", centre).collect() for x in r)
        return compare(docs, rows, centre, info)

    monkeypatch.setattr(similar, "_links_to_centres", watch)
    rows = similar.similar_groups(spark.createDataFrame(made, "doc_id long, text string").repartition(4)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(k, 2 if k % 3 == 2 else 0) for k in range(30)} | {(40, 0)}
    assert {1, 40} <= compared <= {0, 1, 2, 40}


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_merge_replay_equals_the_reference_encoder(docs, texts, empty):
    import tiktoken
    codec = merges.Codec.from_file(merges.ranks_path())
    encoder = tiktoken.Encoding("ranks", pat_str=merges.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    encoded = merges.encode_texts(docs.where("doc_id is not null"), codec)
    for row in encoded.collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoder.encode_ordinary(texts[row["doc_id"]] or "")
    assert {r["text"] for r in merges.decode_ids(encoded, codec).collect()} == {t or "" for t in texts}
    assert merges.encode_texts(empty, codec).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_token_files_round_trip(spark, docs, texts, empty, scratch_dir):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = True
    packing.write_tokens(docs.where("keep_id = 'x'"), path, f"{scratch_dir}/tokens")
    start = 0
    for row in packing.read_tokens(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        ids = [*encoder.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, packing.END]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    packing.write_tokens(empty, path, f"{scratch_dir}/none")
    assert packing.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_grammar_expands_to_the_same_ids():
    pick = np.random.default_rng(2)
    ids = pick.integers(0, 9, 5_000).astype(np.int32)
    bounds = np.array([0, 0, 7, 8, 3_000, 5_000, 5_000])
    symbols, edges, rules, lengths = packing.compress(ids, bounds, 10)
    assert len(rules) and len(symbols) < len(ids)
    assert (packing.expand(symbols, rules, lengths, 10) == ids).all()
    for i in range(len(bounds) - 1):
        part = packing.expand(symbols[edges[i]:edges[i + 1]], rules, lengths, 10)
        assert (part == ids[bounds[i]:bounds[i + 1]]).all()


def test_leaks_are_found_and_clean_texts_left(spark, docs, empty):
    items = [(i, words(100 + i, 25 + i)) for i in range(20)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    planted = {i: f"{words(i, 50)} {items[i][1]} {words(-i, 70)}" for i in range(20)}
    edited = items[3][1].split()
    edited[5], edited[12] = "changed", "words"
    planted[50] = f"{words(60, 33)} {' '.join(edited)} {words(61, 9)}"
    planted |= {k: words(k, 300) for k in range(200, 260)}
    planted |= {300: None, 301: "", 302: " ".join(items[4][1].split()[:8])}
    rows = spark.createDataFrame(list(planted.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(rows, benchmark).collect()}
    assert found == {(i, i) for i in range(20)} | {(50, 3)}
    assert contamination.drop_leaks(rows, benchmark).count() == len(planted) - 21
    assert contamination.find_leaks(empty, benchmark).count() == 0
    assert contamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_copies_are_found_among_other_words(spark):
    items = [(i, words(1000 + i, 15 + i % 6)) for i in range(1000)]
    # Made up: each copy stands between repeats of one rare word of the next item.
    repeats = [" ".join([text.split()[0]] * (20 + i % 20)) for i, text in items]
    planted = [(i, f"{repeats[i - 1]} {text} {repeats[i - 1]}") for i, text in items]
    found = contamination.find_leaks(spark.createDataFrame(planted, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_common_words_is_the_longest_common_subsequence():
    pick = random.Random(4)
    for _ in range(200):
        a, b = ([pick.randrange(6) for _ in range(pick.randrange(1, 14))] for _ in range(2))
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        assert contamination.common_words(np.array(a), np.array(b)) == rows[-1][-1]


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header>
    <p>First<br>line of <b>bo</b>ld text, long enough to count.</p><script>var a = "</p>";</script><p>Short.</p>
    <div class="comments"><p>A reader's remark that is as long as the article itself, or longer.</p></div>
    <p>Open &lt;tag&gt;</article><footer>(c)</footer></body>"""
    assert extraction.main_text(page) == "A & B First line of bold text, long enough to count. Short. Open <tag>"
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<nav>x</nav>") == ""


def test_short_sections_of_an_article_stay():
    short = "".join(f"<section><p>Short {i}.</p><p>Line.</p></section>" for i in range(6))
    page = f"<article><div><p>{'long ' * 400}</p></div>{short}</article><div><p>Other</p></div>"
    assert extraction.main_text(page) == " ".join(["long"] * 400 + [f"Short {i}. Line." for i in range(6)])


def test_marked_elements_are_chosen_by_their_ratio():
    story = "<article><h1>Title</h1><p>" + "long " * 80 + "</p><section><p>Short.</p></section></article>"
    links = "<article>" + "".join(f"<p><a href='/{i}'><b>More {i}</b></a></p>" for i in range(8)) + "</article>"
    assert extraction.main_text(story + links) == " ".join(["Title", *["long"] * 80, "Short."])


def test_shards_are_even_gapless_and_rebalance(spark, docs, empty, scratch_dir):
    rows = [(i, words(i, 3 + i % 40)) for i in range(900)] + [(i, "same text") for i in range(900, 1300)] + [(None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(table, 4, map_folder=f"{scratch_dir}/map").toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() < 1.02 * sizes.min()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert found[found["text_crc32"] == zlib.crc32(b"same text")]["shard"].nunique() == 1
    more = table.union(spark.createDataFrame([(i, words(i, 30)) for i in range(2000, 2300)], table.schema))
    again = sharding.assign_shards(more, 4, map_folder=f"{scratch_dir}/map", rebalance=True).toPandas()
    both = found.merge(again, on="doc_id")
    assert (both["shard_x"] == both["shard_y"]).mean() > 0.8
    assert sharding.read_map(spark, f"{scratch_dir}/map").first()["version"] == 2
    assert sharding.assign_shards(docs, 4).count() == docs.count()
    assert sharding.assign_shards(empty, 4).count() == 0


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = languages.document_languages(spark, folder).where("held_out").join(langs, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.94
    assert found[found["toxic"] == 1]["predicted"].mean() > 0.5


def test_classifiers_take_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for table in (docs, empty):
        assert quality.score_documents(table, quality.learn(table, labels)).count() == table.count()
        assert toxicity.score_documents(table, toxicity.learn(table, labels)).count() == table.count()
    model = languages.learn(spark.createDataFrame([(1, "der und die", "de"), (2, "the and of", "en")],
                                                  "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identify(docs, model).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[7] != "und"


def test_quality_is_learnt_from_every_label(spark):
    # Made-up features: the weights are those of the loss over all pairs, the split lies between the kinds.
    draw = np.random.default_rng(5)
    good, bad = draw.normal(0.6, 1, (300, 3)), draw.normal(0, 1, (200, 3))
    rows = [(1, x.tolist()) for x in good] + [(0, x.tolist()) for x in bad]
    found = quality.rank(spark.createDataFrame(rows, "label int, x array<double>").repartition(5))
    both = np.vstack([good, bad])
    gap = ((good[:, None] - bad[None]) / found.scale).reshape(-1, 3)
    p = 1 / (1 + np.exp(gap @ found.weights))
    assert np.abs(gap.T @ p / len(gap) - 1e-3 * found.weights).max() < 1e-3
    assert np.allclose(found.scale, both.std(axis=0), atol=1e-5)
    assert ((both / found.scale) @ found.weights < found.split).sum() == 200


def test_insults_with_inserted_letters_stay_close():
    """Made-up insults: the kernel ranks altered spellings above other words."""
    plain, *others = toxicity._word_features(["stupid", "stuupid", "stu-pid", "stpid", "student", "table"])
    near = toxicity._kernel(others, [plain])[:, 0]
    assert near[:3].min() > 2 * near[4] and near[:2].min() > near[3]


def test_grammar_shrinks_long_repeats():
    ids = np.concatenate([np.tile(np.arange(100, 164), 400), np.arange(5), np.tile(np.arange(100, 164), 3)]).astype(np.int32)
    bounds = np.array([0, 0, 25_600, 25_605, len(ids)])
    symbols, edges, rules, lengths = packing.compress(ids, bounds, 50_000)
    assert len(symbols) < 100 and edges[0] == edges[1] == 0
    for i in range(4):
        part = packing.expand(symbols[edges[i]:edges[i + 1]], rules, lengths, 50_000)
        assert (part == ids[bounds[i]:bounds[i + 1]]).all()


def test_shards_keep_equal_texts_together_beside_a_large_group(spark):
    texts = ["large text " * 20] * 3000 + [f"text {i % 600}" for i in range(1800)]
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), 4, slots=64).toPandas()
    homes = found.groupby("text_crc32")["shard"].nunique()
    assert homes[homes.index != zlib.crc32(texts[0].encode())].max() == 1
    assert found.groupby("shard")["size"].sum().max() < 1.2 * found["size"].sum() / 4


def test_names_and_open_tags_do_not_hide_the_article():
    text = extraction.main_text
    assert text('<article class="post has-sidebar"><p>Real text.</p></article>') == "Real text."
    assert text('<p class="ad">Buy now<p>Article text') == "Article text"
    assert text('<article><ul><li class="share">Send<li>One<li><p>Two<li>Three</ul><p>End</article>') == "One Two Three End"
    assert text('<main><table><tr><td class="ads">x<td>A<tr><td>B</table>C</main>') == "A B C"
    for name in ("ad", "cookie-banner", "site-header", "comments", "big related-links", "sidebar_2"):
        assert text(f'<main><div class="{name}">no</div><p>yes</p></main>') == "yes"


def test_pages_with_nulls_and_clashing_columns(spark):
    schema = "page_id int, url string, html string, text int, n_chars string"
    pages = spark.createDataFrame([(1, None, None, 1, "x"), (None, "u", "<p>Aé</p>", 1, "x"), (3, "u", "", None, None)], schema)
    assert sorted(map(tuple, extraction.extract_pages(pages).collect()), key=str) == [
        (1, None, "", 0), (3, "u", "", 0), (None, "u", "Aé", 2)]
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_text_in_no_language_goes(spark):
    pick = random.Random(1)
    known = [(i, " ".join(pick.choices("the cat sat on a mat and saw that rat".split(), k=30)), "en") for i in range(40)]
    odd = [(50, "Тихо падает снег на поля", None), (51, "0xdeadbeef 1f3a9c7b zqxj", None), (52, "12 34", None), (53, None, None),
           (54, "that cat", None)]
    docs = spark.createDataFrame([*known, *odd], "doc_id int, text string, lang string")
    assert {r["doc_id"] for r in languages.keep_identified(docs).collect()} == {*range(40), 54}
    assert languages.keep_identified(docs.where("lang is null")).count() == 5


@pytest.mark.parametrize("count", range(8))
def test_a_few_words_are_a_whole_set(count):
    data = np.frombuffer(" ".join("abcdefgh"[:count]).encode(), dtype=np.uint8)
    sets, firsts = similar.shingles.shingle_sets(data, np.array([0, len(data)]))
    assert len(sets) == firsts[1] == (0 if count == 0 else max(1, count - 4))


def test_a_pair_is_reported_under_its_first_common_segment_only():
    least = np.array([[1, 4, 7], [1, 4, 9], [4, 9, 9]])
    a, b = np.array([0, 0, 0, 1]), np.array([1, 1, 2, 2])
    assert similar._reported_before(np.array([4, 4, 4]), least, a, b).tolist() == [True, True, False, False]
    assert similar._reported_before(np.array([1, 1, 1]), least, a[:1], b[:1]).tolist() == [False]
