"""Measuring what a job sends through shuffles."""

from collections import Counter
from unittest.mock import patch


def measure_shuffle(session, job):
    """The job's result, and the ``rows`` and raw ``bytes`` shuffled for it and what it stores."""
    moved = Counter()
    frame_type = type(session.range(0))
    writer_of = frame_type.write.fget

    def measure(rows):
        plan = rows._jdf.queryExecution().executedPlan()
        plan.execute().count()
        for metrics in (
            node.metrics() for node in _walk_plan(plan) if node.nodeName() == "Exchange"
        ):
            moved["rows"] += metrics.apply("shuffleRecordsWritten").value()
            moved["bytes"] += metrics.apply("dataSize").value()

    def measuring(rows):
        if rows.sparkSession is session:
            measure(rows)
        return writer_of(rows)

    with patch.object(frame_type, "write", property(measuring)):
        result = job()
    measure(result)
    return result, moved


def _walk_plan(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        below = [plan.executedPlan()]
    elif plan.nodeName().endswith("QueryStage"):
        below = [plan.plan()]
    else:
        below = map(plan.children().apply, range(plan.children().size()))
    for child in below:
        yield from _walk_plan(child)
