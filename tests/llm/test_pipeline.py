"""Each stage of the corpus pipeline on what the one before kept."""

import os
from collections import Counter

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from marketlake.llm import bpe, simhash
from marketlake.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory):
    """Tables before the first stage and after each, from documents with nulls and repeated rows."""
    base = f"{data_dir}/odd"
    folder = tmp_path_factory.mktemp("stages")
    docs = read_table(spark, base, "documents")
    tables = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, base), str(folder / name))
        tables[name] = docs
    return tables


def _ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_stages_keep_the_columns_and_add_no_documents(stages):
    names = list(stages)
    for before, after in zip(names[:-2], names[1:-1]):
        assert stages[after].columns == stages["documents"].columns
        assert set(_ids(stages[after])) <= set(_ids(stages[before]))
    for name in ("quality", "toxicity", "near_duplicates"):
        assert not _ids(stages[name]) - _ids(stages[names[names.index(name) - 1]])


def test_quality_drops_the_lowest_grade_only(stages):
    before, after = stages["documents"].count(), stages["quality"].count()
    assert before / 2 < after < before


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir, stages):
    labels = {r.doc_id: r.toxic for r in read_table(spark, f"{data_dir}/odd", "labels").collect()}
    before, after = set(_ids(stages["quality"])), set(_ids(stages["toxicity"]))
    toxic = {d for d in before if labels.get(d) == 1}
    clean = {d for d in before if labels.get(d) == 0}
    assert toxic and len(toxic & after) <= 0.25 * len(toxic)
    assert len(clean & after) >= 0.97 * len(clean)


def test_one_document_of_each_group_stays(stages):
    groups = Counter(r.component_id for r in simhash.simhash_components(stages["toxicity"]).select("component_id").distinct().collect())
    assert set(_ids(stages["near_duplicates"])) == set(groups)
    assert set(_ids(stages["near_duplicates"]).values()) == {1}


def test_mix_takes_no_document_more_than_twice(stages):
    assert set(_ids(stages["mix"]).values()) <= {1, 2}


def test_tokens_decode_to_the_texts(stages):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    plain = tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in stages["mix"].select("doc_id", "text").collect()}
    rows = stages["tokens"].collect()
    assert Counter(r.doc_id for r in rows) == _ids(stages["mix"])
    for r in rows:
        assert r.n_tokens == len(r.ids)
        assert plain.decode_bytes(r.ids).decode() == texts[r.doc_id]


def test_no_documents(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = read_table(spark, base, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
        assert docs.count() == 0
