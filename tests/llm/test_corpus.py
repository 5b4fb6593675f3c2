"""Corpus operators against brute-force versions, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken

from marketlake.llm import bpe, html, licenses, mixing, neighbours, quality, sharding, simhash, topk, toxicity

WORDS = "river stone lamp green quiet market paper window seven cloud train bread".split()


def made_up_text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, a blank and a column of a clashing name."""
    rng = random.Random(5)
    texts = [made_up_text(rng, 60) for _ in range(40)]
    texts += [texts[0]] * 5 + [t + " end" for t in texts[:10]] + [None, "", " \t", "A"]
    rows = [(i, t, ["a", "b", None][i % 3], i) for i, t in enumerate(texts)] + [(None, texts[1], "a", 0), (3, texts[3], "a", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, root long")


def test_simhash_components_match_all_pairs(docs):
    rows = simhash.simhash_components(docs).collect()
    assert len(rows) == docs.count()
    group = {r.fingerprint: r.fingerprint for r in rows}
    for _ in group:
        for a in group:
            for b in group:
                if (int(a, 16) ^ int(b, 16)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    for r in rows:
        ids = [o.doc_id for o in rows if group[o.fingerprint] == group[r.fingerprint] and o.doc_id is not None]
        assert r.component_id == min(ids)


def test_search_plan_covers_the_distance():
    sample = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    plan = simhash.plan_search(sample, 10**6, 4)
    assert sum(t + 1 for _, t in plan) == 5


def test_mix_meets_targets_and_limits(docs):
    rows = mixing.mix_sources(docs).select("source", "mix.*").collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.repeats <= 2 for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= 2 * max(r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_shards_respect_the_limit(docs):
    rows = sharding.assign_shards(docs, 2500).collect()
    assert len(rows) == docs.count()
    sums, texts = {}, {}
    for r in rows:
        sums[r.shard] = sums.get(r.shard, 0) + r.bytes
        texts.setdefault(r.shard, set()).add(r.doc_id)
    assert all(r.shard_bytes == sums[r.shard] for r in rows)
    assert all(n <= 2500 or len(texts[s]) == 1 for s, n in sums.items())
    assert not any(a != b and b.startswith(a) for a in sums for b in sums)


def test_encoding_equals_library_and_survives_edits():
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for text in ["", "Hello  world's 123\n\n ok", "a" * 300, "naïve 你好 🙂 <|endoftext|>", "====----" * 30]:
        assert vocabulary.encode(text) == library.encode_ordinary(text)
        assert vocabulary.decode(vocabulary.encode(text)).decode() == text
    edited = bpe.PrefixEncoding(vocabulary, b"internationalisation")
    edited.replace(5, 13, b"view")
    edited.append(b"able")
    assert edited.ids() == bpe.PrefixEncoding(vocabulary, b"interviewisationable").ids()


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-3, 4, 4).tolist() for i in range(700)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<long>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_inner_products(table, table.where("vec_id % 50 = 0"), 5).collect()}
    want = set()
    for q in range(0, 700, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert got == want


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * 0.02).tolist(), i % 2) for i in range(60)]
    odd = [(60, rows[0][1], 0), (61, None, 0), (62, [0.0] * 16, 0), (63, rows[0][1], None), (64, [float("nan")] * 16, 1)]
    got = {r.vec_id: r for r in neighbours.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == 65
    for i in range(60):
        assert got[i].component_id == i % 12
        assert got[i].n_links == (5 if i % 12 == 0 else 4)
    assert got[60].component_id == 0 and all(got[i].n_links == 0 and got[i].kept for i in (61, 62, 63, 64))


def test_license_scan():
    row = licenses.scan_text("Some text. Released under the\nMIT License. Relased undr the MIT license")
    assert row[:6] == (12, 2, 5, 10, "mit", "mit") and len(row[7]) == 2
    assert licenses.scan_text(None)[:7] == (0, 0, None, None, "", "", 0.0)


def test_misspelt_notice_before_an_exact_one():
    """The misspellings are made up for the test."""
    row = licenses.scan_text("Relased undr the MIT license. Released under the MIT license.")
    assert [(n["first_word"], n["last_word"], n["edits"]) for n in row[7]] == [(0, 4, 2), (5, 9, 0)]


def test_main_text():
    page = (
        "<nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Tea &amp; milk</h1>"
        "<p>One\n two <b>three</b><p>Four.</article><footer>&copy; us</footer>"
    )
    assert html.main_text(page) == "Tea & milk\nOne two three\nFour."
    assert html.main_text(None) == html.main_text("") == ""


def test_names_around_an_article_do_not_hide_it():
    text = "<p>" + "The river ran past the old mill and on to the sea. " * 4
    story = f"<header class='entry-header'><h1>Tea</h1></header>{text}"
    want = html.main_text(f"<article>{story}</article>")
    assert want.startswith("Tea\nThe river")
    assert html.main_text(f"<body class='single has-sidebar'><article>{story}</article><div class=sidebar>{text}</div>") == want
    assert html.main_text(f"<div class='header-fixed'><main class='with-sidebar'>{story}</main></div>") == want
    assert html.main_text(f"<article>{story}<section id=comments><article>{text}</article></section></article>") == want
    assert html.main_text(f"<aside><article>{text}</article></aside><div style='display:none'><main>{text}</main></div>") == ""


def test_markup_does_not_swallow_an_article():
    text = "The river ran past the old mill and on to the sea. " * 4
    for markup in ("<title-bar></title-bar>", "<svg-icon></svg-icon>", "<svg class=x />", "<p title=it's>"):
        assert html.main_text(f"<article>{markup}<p>{text}</article>") == text.strip(), markup
    assert html.main_text(f"<article><div class='share-price-story'>{text}</div></article>") == text.strip()
    assert html.main_text(f"<article><p>{text}<div class='share-buttons'>Share this</div><div class='comment-text'>{text}</div></article>") == text.strip()


def test_licences_are_told_apart():
    cases = {
        "Licensed under CC BY-ND 4.0": "cc-by-nd", "Licensed under CC-BY-NC-SA 4.0.": "cc-by-nc-sa", "licensed undr CC BY 4.0": "cc-by",
        "licensed under the apple license version 2 0": "", "licensd under the apache license version 2.0": "apache",
    }
    assert {text: licenses.scan_text(text)[5] for text in cases} == cases


def test_mix_keeps_columns_of_clashing_names(spark):
    table = spark.createDataFrame([(1, "a b", "s", 7, 8)], "doc_id long, text string, source string, rule int, mix int")
    row = mixing.mix_sources(table).first()
    assert (row.rule, row.mix.size) == (7, 2)


def test_length_and_links_decide_where_names_only_mention_other_parts():
    text = "The river ran past the old mill and on to the sea. " * 4
    page = f"<div class='page has-sidebar'><p>{text}<p>{text}<p>{text}<ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div>"
    assert html.main_text(page) == "\n".join([text.strip()] * 3)


def test_quality_and_toxicity_on_made_up_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(240):
        text = made_up_text(rng, 50)
        if i % 4 == 0:
            text = " ".join(w + "###" for w in text.split())
        if i % 5 == 0:
            text += " grumblefoo"  # stands for an insult
        rows.append((i, text, int(i % 4 != 0), int(i % 5 == 0)))
    rows.append((None, None, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    graded = quality.grade_documents(table, quality.graded_labels(table), top=2).where("doc_id is not null").collect()
    assert all((r.quality_grade.tail >= 0.5) == bool(r.quality) for r in graded)
    scored = toxicity.score_toxicity(table, toxicity.learning_rows(table, table.select("doc_id", "toxic"))).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)


def test_copies_of_one_toxic_text_leave_other_cues_in(spark):
    """Made-up texts: many copies of one long toxic text, and an insult in few others."""
    rng = random.Random(11)
    long_text = " ".join("".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(3000))
    texts = [(long_text, 1)] * 40 + [(made_up_text(rng, 30) + " grumblefoo", 1) for _ in range(12)]
    texts += [(made_up_text(rng, 30), 0) for _ in range(120)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, table).where("doc_id >= 40").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)


def test_insults_in_long_and_spaced_runs_are_found(spark):
    """Made-up texts with a stand-in for an insult, stretched or among spaced letters."""
    rng = random.Random(13)
    texts = [(made_up_text(rng, 30) + " grumblefoo" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    hidden = ["g" * 200 + "rumblefoo", " ".join("greengrumblefoo"), ".".join("riverstonelampgreenquiet" * 4 + "grumblefoo")]
    clean = ["g" * 200 + "reen", " ".join("greenriver"), ".".join("riverstonelampgreenquiet" * 4)]
    docs = labelled.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(hidden + clean)], "doc_id long, text string"))
    scored = toxicity.score_toxicity(docs, labelled).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in scored] == [True] * 3 + [False] * 3


def test_cue_choice_does_not_depend_on_how_many_are_fetched(spark):
    rng = random.Random(12)
    rows = [(f"cue{i}", rng.sample(range(100, 130), rng.choice([0, 0, 1])), rng.sample(range(60), rng.randrange(2, 25))) for i in range(50)]
    table = spark.createDataFrame(rows, "cue string, clean array<long>, toxic array<long>").coalesce(1)
    assert list(toxicity.select_cues(table, 3)) == list(toxicity.select_cues(table, 1000))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.simhash_components(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
