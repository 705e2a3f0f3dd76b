"""Physical-plan shape: the properties that keep the jobs fast at scale."""


import pytest

from quire.plans import records as R
from quire.plans import text as T
from quire.plans import weather as W


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(T.word_count_query(spark, sf001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan


def test_inverted_index_counts_before_gathering(spark, sf001):
    plan = plan_of(T.inverted_index_query(spark, sf001))
    assert "partial_count" in plan and "partial_collect_list" in plan


def test_weather_jobs_read_only_the_line(spark, sf001):
    for df in (W.max_temperature_query(spark, sf001), W.hottest_reading_query(spark, sf001)):
        plan = plan_of(df)
        assert "struct<value:string>" in plan
        assert "partial_max" in plan or "partial_min" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    lines = plan_of(T.top_words_per_file_query(spark, sf001)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(file" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert partial > exchange  # printed below the exchange, so it runs before it


def test_total_order_numbering_sends_only_partition_sizes_to_one_task(spark, sf001):
    lines = plan_of(T.sort_word_counts_query(spark, sf001)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    assert all("HashAggregate(keys=[_part" in lines[i + 1] for i in singles)


def test_top_words_takes_top_k_per_task(spark, sf001):
    plan = plan_of(T.top_words_query(spark, sf001))
    assert "TakeOrderedAndProject(limit=100" in plan


@pytest.mark.parametrize("name", ["word_count", "inverted_index", "tf_idf", "top_words_per_file"])
def test_text_jobs_run_no_python(spark, sf001, name):
    plan = plan_of(getattr(T, f"{name}_query")(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["parse_weather_strict", "temperature_anomalies", "weather_quality_report"])
def test_weather_jobs_run_no_python(spark, sf001, name):
    plan = plan_of(getattr(W, f"{name}_query")(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_encoding_runs_in_the_jvm_and_decoding_in_arrow_batches(spark, sf001):
    assert "EvalPython" not in plan_of(R.encode_avro_pairs_query(spark, sf001))
    assert "ArrowEvalPython" in plan_of(R.decode_avro_payloads_query(spark, sf001))
