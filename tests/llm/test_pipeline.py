"""The corpus pipeline over the small tables, stage by stage."""

from corpus_pipeline import STAGES, run
from tillroll.sources.tables import read_table


def test_stages_keep_documents_whole(spark, small):
    docs = read_table(spark, small, "documents")
    for name, stage in STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= docs.count()
        docs = out
    tokens = run(spark, small)
    assert tokens.count() == docs.count()
    assert tokens.filter("n_tokens <> size(token_ids)").count() == 0
