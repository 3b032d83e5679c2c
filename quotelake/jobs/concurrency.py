"""Concurrent execution of a job's independent writes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quotelake.session import temporary_setting

_EXCLUDED_RULES = "spark.sql.optimizer.excludedRules"
# This rule evaluates expressions over a local relation at planning time. Concurrent plans derived from the same
# DataFrame would then share one JSON parser and read each other's rows. In tasks, each has its own parser.
_CONVERT_TO_LOCAL_RELATION_RULE = (
    "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
)


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` in parallel threads to make use of idle executors, and return their results.

    The actions inherit the caller's job group. If one fails, its exception is raised only after all have finished.
    """
    excluded_rules = ",".join(
        filter(
            None,
            (spark.conf.get(_EXCLUDED_RULES, None), _CONVERT_TO_LOCAL_RELATION_RULE),
        )
    )
    with temporary_setting(spark, _EXCLUDED_RULES, excluded_rules), ThreadPoolExecutor(
        len(actions)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
