"""Physical-plan checks: no nested-loop or cartesian joins, no Python evaluation, bounded windows."""

from __future__ import annotations

import pytest

from chainlake.plans import decode, models as m, progress
from chainlake.sources.tables import read_table

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _plans(spark, d):
    def t(name):
        return read_table(spark, d, name)

    typed = m.typed_transfers(t("eth_token_transfers"), t("eth_blocks"))
    return {
        "token_holders": m.token_holders(t("eth_token_transfers"), t("eth_contracts"), t("eth_tokens")),
        "token_activity": m.token_activity(typed),
        "daily_holders": m.daily_holders(m.daily_balances(typed, t("token_rankings"))),
        "token_summary": m.token_summary(
            m.token_holders(t("eth_token_transfers"), t("eth_contracts"), t("eth_tokens")),
            t("eth_tokens"), t("eth_contracts"), t("eth_blocks"), t("token_rankings"),
        ),
        "find_gaps": progress.find_gaps(t("eth_blocks")),
        "decode_transactions": decode.decode_transactions(t("rpc_responses")),
        "extract_token_transfers": decode.extract_token_transfers(t("eth_logs")),
    }


@pytest.fixture(scope="module")
def plans(spark, data_root):
    return {k: _plan(v) for k, v in _plans(spark, f"{data_root}/sf0.01").items()}


@pytest.mark.parametrize("name", ["token_holders", "token_activity", "daily_holders", "token_summary", "find_gaps", "decode_transactions", "extract_token_transfers"])
def test_no_nested_loops_or_python(plans, name):
    for word in FORBIDDEN:
        assert word not in plans[name], f"{name} uses {word}"


def test_gap_window_is_partitioned_by_bucket(plans):
    windows = [line for line in plans["find_gaps"].splitlines() if "Window [lag(n" in line]
    assert windows and all("_bucket" in line for line in windows)
