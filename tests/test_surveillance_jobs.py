"""Surveillance jobs against reference SQL, and the laws that their measures obey."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from caseflow.operators import risk
from caseflow.plans.linelist_jobs import clean_cases


def log_loss(pairs: list[tuple[int, float]]) -> float:
    return -sum(math.log(risk if died else 1 - risk) for died, risk in pairs) / len(pairs)


def test_unseen_and_missing_values_get_a_risk(spark):
    schema = "age int, sex string, department string, contagion_source string, is_deceased int"
    known = [(age, sex, "A", "RELACIONADO", int(age > 60 and i % 3 == 0))
             for i in range(9) for age in (10, 30, 50, 70, 90) for sex in "FM"]
    model = risk.fit_death_risk(spark.createDataFrame(known, schema))
    asked = [(90, "F", "A", "RELACIONADO", 0), (90, "F", "A", "RELACIONADO", 1), (20, "F", "A", "RELACIONADO", 0),
             (None, None, None, None, 0), (999, "X", "ELSEWHERE", "NEW", 0)]
    old, same, young, *odd = [r.risk for r in risk.death_risk(model, spark.createDataFrame(asked, schema)).collect()]
    assert old == same > young
    assert all(0 < r < 1 for r in odd)
