"""The closed-form payment schedules agree with a month-by-month loop on random intervals."""

import calendar
import datetime as dt
import random
from decimal import Decimal

import pytest

from patronage.operators import billing as B

PRICES = {"basic monthly": Decimal("9.90"), "pro monthly": Decimal("19.90"), "pro annual": Decimal("199.00")}
IDS = {"trial": 0, "basic monthly": 1, "pro monthly": 2, "pro annual": 3, "churn": 4}
STEP = {"basic monthly": 1, "pro monthly": 1, "pro annual": 12}


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def stepped(row, year):
    """Payments of one paid row, each date stepped from the previous one."""
    out, pay, first = [], row["start_date"], True
    while True:
        if first or row["next_date"] is None or pay < row["next_date"]:
            amount = row["opening"] if first else PRICES[row["plan_name"]]
            if pay.year == year:
                out.append((row["customer_id"], row["plan_name"], pay, amount))
        else:
            break
        if pay >= dt.date(year, 12, 1):
            break
        pay, first = add_months(pay, STEP[row["plan_name"]]), False
    return out


def random_history(seed: int):
    # Made-up plan histories with month ends, leap days and same-day changes.
    rng = random.Random(seed)
    rows = []
    for customer in range(60):
        day = dt.date(2019, 11, 1) + dt.timedelta(days=rng.randint(0, 500))
        if rng.random() < 0.3:
            day = dt.date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])
        if rng.random() < 0.1:
            day = dt.date(2020, 2, 29)
        plans = [rng.choice(["basic monthly", "pro monthly", "pro annual", "churn"]) for _ in range(rng.randint(1, 4))]
        dates = [day]
        for _ in plans[1:]:
            dates.append(dates[-1] + dt.timedelta(days=rng.choice([0, 1, 28, 29, 30, 31, 45, 200])))
        for i, name in enumerate(plans):
            rows.append(
                {
                    "customer_id": customer,
                    "plan_name": name,
                    "start_date": dates[i],
                    "next_plan": plans[i + 1] if i + 1 < len(plans) else None,
                    "next_date": dates[i + 1] if i + 1 < len(plans) else None,
                    "past_plan": plans[i - 1] if i > 0 else None,
                    "past_date": dates[i - 1] if i > 0 else None,
                }
            )
    return rows


@pytest.mark.parametrize("seed", [7, 11])
@pytest.mark.parametrize("year", [2020, 2021])
def test_payment_schedule_matches_month_by_month_loop(spark, seed, year):
    rows = random_history(seed)
    for r in rows:
        r["plan_id"] = IDS[r["plan_name"]]
        r["first_date"] = min(x["start_date"] for x in rows if x["customer_id"] == r["customer_id"])
    schema = (
        "customer_id bigint, plan_id bigint, plan_name string, start_date date, next_plan string, next_date date, "
        "first_date date, past_plan string, past_date date"
    )
    cols = [c.split()[0] for c in schema.split(", ")]
    history = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    plans = spark.createDataFrame(
        [(i, n, PRICES.get(n, Decimal("0") if n == "trial" else None)) for n, i in IDS.items()],
        "plan_id bigint, plan_name string, price decimal(5,2)",
    )
    expected = []
    for r in rows:
        if r["plan_name"] not in PRICES:
            continue
        credit = r["plan_name"] in ("pro monthly", "pro annual") and r["past_plan"] == "basic monthly"
        r["opening"] = PRICES[r["plan_name"]] - (PRICES["basic monthly"] if credit else 0)
        expected += stepped(r, year)
    got = [
        (p.customer_id, p.plan_name, p.payment_date, p.amount)
        for p in B.payment_schedule(history, plans, year).collect()
    ]
    assert sorted(got) == sorted(expected)
