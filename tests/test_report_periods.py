"""Reports by period count everything at its own time."""

from __future__ import annotations

import pytest

from convolytics.operators import metrics
from convolytics.operators.ingest import KEY
from convolytics.plans.inputs import Inputs
from convolytics.plans.reports import custom_report
from convolytics.session import saved


def test_days_agree_with_the_overview_and_add_up(spark, data_root):
    base = f"{data_root}/odd"
    i = Inputs(spark, base, texts=False)
    report = saved(custom_report(spark, base), "report")
    days = {r.period.date(): r for r in report.filter("level = 3").collect()}
    overview = metrics.daily_overview(i.validated, i.store).collect()
    assert {r.day: r.messages for r in overview} == {d: r.messages for d, r in days.items() if r.messages}
    assert all(days[r.day].conversations >= r.conversations for r in overview)

    total = report.filter("level = 7").first()
    assert total.messages == metrics.total_messages(i.validated, i.store).first().messages
    # The report covers conversations with messages only.
    talks = i.store.join(metrics.scoped_messages(i.validated, i.store), KEY, "left_semi")
    assert total.tool_calls == sum(r.calls for r in metrics.tool_usage(i.validated, talks).collect())
    assert total.mean_response_seconds == pytest.approx(metrics.response_time(i.validated, i.store).first().mean_seconds)
    # A conversation that goes on for days counts once in the total.
    assert total.conversations < sum(r.conversations for r in days.values())
