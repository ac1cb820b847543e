"""Capture the physical plans and stage metrics of Spark queries run within a block of code."""

import re
from collections import Counter
from contextlib import contextmanager
from itertools import takewhile

from tests.support.tables import settings


class ExecutedPlans(list):
    """A list of physical plan strings, one per executed query, with one line per operator."""

    def count(self, pattern):
        return sum(
            bool(re.search(pattern, operator))
            for plan in self
            for operator in plan.splitlines()
        )


@contextmanager
def executed_plans(spark):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    previous_execution_id = get_last_execution_id()
    plans = ExecutedPlans()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append(
            "\n".join(
                nodes.apply(i).desc().replace("\n", " ") for i in range(nodes.size())
            )
        )


@contextmanager
def work_done(spark):
    """Sum ``rows_written``, ``rows_shuffled`` and ``bytes_shuffled`` over all stages run within the block."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    for stage in takewhile(
        lambda stage: stage.stageId() >= first_stage_id,
        map(stages.apply, range(stages.size())),
    ):
        metrics["rows_written"] += stage.outputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
