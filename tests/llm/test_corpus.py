from pyspark.sql import functions as F

from cuadre import session
from cuadre.llm import corpus


def test_freed_memory_is_released_before_each_materialization(spark, monkeypatch):
    release_results = []

    def spy_return_freed_memory(spark_session):
        release_results.append(session.return_freed_memory(spark_session))

    monkeypatch.setattr(
        corpus, "return_freed_memory", spy_return_freed_memory, raising=False
    )
    stored_df = corpus.store(spark.range(5), "numbers")
    assert corpus.materialize_with_metric(stored_df, "numbers", F.sum("id"))[1] == 10
    assert release_results == [True, True]
