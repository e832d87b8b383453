"""Small worked examples with known answers, plus odd rows."""

import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import billing as B
from patronage.operators import loyalty as L
from patronage.operators import subscriptions as S


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def restaurant(spark):
    # A public worked example with three products and three customers; its answers are known.
    menu = spark.createDataFrame(
        [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], "product_id bigint, product_name string, price int"
    )
    members = spark.createDataFrame([("A", d("2021-01-07")), ("B", d("2021-01-09"))], "customer_id string, join_date date")
    sales = [
        ("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2), ("A", "2021-01-10", 3),
        ("A", "2021-01-11", 3), ("A", "2021-01-11", 3),
        ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1), ("B", "2021-01-11", 1),
        ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
        ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3),
    ]
    purchases = spark.createDataFrame(
        [(c, d(o), p, dt.datetime(2021, 3, 1)) for c, o, p in sales],
        "customer_id string, order_date date, product_id bigint, loaded_at timestamp",
    )
    return purchases, menu, members


def as_dict(df, key="customer_id"):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_spend_visits_and_first_items(restaurant):
    p, m, _ = restaurant
    assert as_dict(L.customer_spend(p, m)) == {"A": ("$76",), "B": ("$74",), "C": ("$36",)}
    assert as_dict(L.visit_days(p)) == {"A": ("4 days",), "B": ("6 days",), "C": ("2 days",)}
    assert as_dict(L.first_basket(p, m)) == {"A": ("curry, sushi",), "B": ("curry",), "C": ("ramen",)}
    assert as_dict(L.first_items(p, m)) == {"A": ("curry,sushi",), "B": ("curry",), "C": ("ramen",)}


def test_top_and_favourite_products(restaurant):
    p, m, _ = restaurant
    assert [tuple(r) for r in L.top_products(p, m).collect()] == [(3, "ramen", 8)]
    assert as_dict(L.favourite_items(p, m)) == {"A": ("ramen", 3), "B": ("sushi, curry, ramen", 2), "C": ("ramen", 3)}


def test_membership_reports(restaurant):
    p, m, b = restaurant
    firsts = sorted(tuple(r) for r in L.first_purchase_as_member(p, m, b).collect())
    assert firsts == [("A", "curry"), ("B", "sushi"), ("C", "not member")]
    assert as_dict(L.last_purchase_before_joining(p, m, b)) == {"A": ("curry, sushi",), "B": ("sushi",), "C": ("not member",)}
    assert as_dict(L.spend_before_joining(p, m, b)) == {"A": ("2", "25"), "B": ("3", "40"), "C": ("not member", "not member")}


def test_points(restaurant):
    p, m, b = restaurant
    assert as_dict(L.loyalty_points(p, m)) == {"A": (860,), "B": (940,), "C": (360,)}
    assert as_dict(L.member_points(p, m, b)) == {"A": (510,), "B": (440,)}
    assert as_dict(L.promotion_points(p, m, b)) == {"A": ("1020",), "B": ("320",), "C": ("not member",)}


def test_ledgers(restaurant):
    p, m, b = restaurant
    rows = L.ranked_purchase_ledger(p, m, b).orderBy("customer_id", "order_date", "product_name").collect()
    flags = {c: [r.member for r in rows if r.customer_id == c] for c in "ABC"}
    ranks = {c: [r.ranking for r in rows if r.customer_id == c] for c in "ABC"}
    assert flags == {"A": list("NNYYYY"), "B": list("NNNYYY"), "C": list("NNN")}
    assert ranks == {"A": [None, None, 1, 2, 3, 3], "B": [None, None, None, 1, 2, 3], "C": [None, None, None]}
    assert L.purchase_ledger(p, m, b).count() == p.count()


def test_odd_rows(spark, restaurant):
    # Made-up odd rows: a NULL customer, an unknown product, a NULL price and a case variant of a name.
    p, m, b = restaurant
    menu = m.unionByName(spark.createDataFrame([(4, "Sushi", None)], m.schema))
    extra = spark.createDataFrame(
        [(None, d("2021-01-01"), 1, None), ("D", d("2021-01-05"), 99, None), ("D", d("2021-01-06"), 4, None)], p.schema
    )
    purchases = p.unionByName(extra)
    spend = as_dict(L.customer_spend(purchases, menu))
    assert spend["D"] == (None,) and None not in spend
    assert as_dict(L.loyalty_points(purchases, menu))["D"] == (None,)
    assert as_dict(L.first_basket(purchases, menu))["D"] == ("Sushi",)
    assert as_dict(L.visit_days(purchases))["D"] == ("2 days",)
    assert L.purchase_ledger(purchases, menu, b).count() == purchases.count()


@pytest.fixture(scope="module")
def service(spark):
    # Journeys of a public worked example; their answers are known.
    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0")), (1, "basic monthly", Decimal("9.90")), (2, "pro monthly", Decimal("19.90")),
         (3, "pro annual", Decimal("199.00")), (4, "churn", None)],
        "plan_id bigint, plan_name string, price decimal(5,2)",
    )
    log = {
        1: [("2020-08-01", 0), ("2020-08-08", 1)],
        2: [("2020-09-20", 0), ("2020-09-27", 3)],
        11: [("2020-11-19", 0), ("2020-11-26", 4)],
        13: [("2020-12-15", 0), ("2020-12-22", 1), ("2021-03-29", 2)],
        15: [("2020-03-17", 0), ("2020-03-24", 2), ("2020-04-29", 4)],
        16: [("2020-05-31", 0), ("2020-06-07", 1), ("2020-10-21", 3)],
        18: [("2020-07-06", 0), ("2020-07-13", 2)],
        19: [("2020-06-22", 0), ("2020-06-29", 2), ("2020-08-29", 3)],
    }
    billing = {
        3: [("2020-01-13", 0), ("2020-01-20", 1)],
        4: [("2020-01-17", 0), ("2020-01-24", 1), ("2020-04-21", 4)],
        69: [("2020-03-07", 0), ("2020-03-14", 1), ("2020-04-14", 2)],
        118: [("2020-01-24", 0), ("2020-01-31", 1), ("2020-06-30", 4)],
    }
    rows = lambda log_: [(c, p, d(s), dt.datetime(2021, 1, 1)) for c, evs in log_.items() for s, p in evs]
    schema = "customer_id bigint, plan_id bigint, start_date date, loaded_at timestamp"
    sample = spark.createDataFrame(rows(log), schema)
    every = spark.createDataFrame(rows({**log, **billing}), schema)
    return plans, sample, every


def test_subscription_reports_on_sample(service):
    plans, events, _ = service
    h = S.plan_history(events, plans)
    assert S.customer_count(events).first()[0] == 8
    assert tuple(S.churn_rate(events, plans).first()) == (2, Decimal("25.0"))
    assert tuple(S.churn_after_trial(h, events).first()) == (1, "13%")
    assert sorted(tuple(r) for r in S.next_plan_distribution(h).collect()) == [
        ("basic monthly", 3, "37.5%"), ("churn", 1, "12.5%"), ("pro annual", 1, "12.5%"), ("pro monthly", 3, "37.5%")
    ]
    assert sorted(tuple(r)[:2] for r in S.plan_mix_as_of(h).collect()) == [
        ("basic monthly", 2), ("churn", 2), ("pro annual", 3), ("pro monthly", 1)
    ]
    assert tuple(S.upgrades_in_year(h).first()) == ("pro annual", 3)
    assert tuple(S.days_to_plan(h).first()) == (Decimal("72.7"), 3)
    assert sorted(tuple(r) for r in S.days_to_plan_histogram(h).collect()) == [
        ("0-30", Decimal("7.0"), 1), ("120-150", Decimal("143.0"), 1), ("60-90", Decimal("68.0"), 1)
    ]
    assert S.transition_count(h).first()[0] == 0
    journeys = {r.customer_id: (r.plans, r.days_difference) for r in S.customer_journeys(events, plans, events).collect()}
    assert journeys[13] == ("trial,basic monthly,pro monthly", "7 days before basic monthly,97 days before pro monthly")
    assert journeys[15] == ("trial,pro monthly,churn", "7 days before pro monthly,36 days before churn")


def payments(df, customer):
    return [(str(r.payment_date), str(r.amount)) for r in df.where(f"customer_id = {customer}").orderBy("payment_order").collect()]


def test_payment_schedule_cases(service):
    plans, _, events = service
    h = S.plan_history(events, plans)
    pay = B.payment_schedule(h, plans, 2020)
    assert payments(pay, 1) == [(f"2020-{m:02d}-08", "9.90") for m in range(8, 13)]
    assert payments(pay, 2) == [("2020-09-27", "199.00")]
    assert payments(pay, 3) == [(f"2020-{m:02d}-20", "9.90") for m in range(1, 13)]
    assert payments(pay, 4) == [("2020-01-24", "9.90"), ("2020-02-24", "9.90"), ("2020-03-24", "9.90")]
    assert payments(pay, 11) == []
    assert payments(pay, 16) == [(f"2020-{m:02d}-07", "9.90") for m in range(6, 11)] + [("2020-10-21", "189.10")]
    assert payments(pay, 19) == [("2020-06-29", "19.90"), ("2020-07-29", "19.90"), ("2020-08-29", "199.00")]
    assert payments(pay, 69) == [("2020-03-14", "9.90"), ("2020-04-14", "10.00")] + [
        (f"2020-{m:02d}-14", "19.90") for m in range(5, 13)
    ]
    assert payments(pay, 118) == [("2020-01-31", "9.90")] + [(f"2020-{m:02d}-29", "9.90") for m in range(2, 7)]
    orders = [r.payment_order for r in pay.where("customer_id = 3").orderBy("payment_order").collect()]
    assert orders == list(range(1, 13))


def test_stated_rules_cases(service):
    plans, _, events = service
    h = S.plan_history(events, plans)
    pay = B.payment_schedule_stated_rules(h, plans, 2020)
    assert payments(pay, 69)[:2] == [("2020-03-14", "9.90"), ("2020-04-14", "19.90")]
    assert payments(pay, 118) == [
        ("2020-01-31", "9.90"), ("2020-02-29", "9.90"), ("2020-03-31", "9.90"), ("2020-04-30", "9.90"), ("2020-05-31", "9.90")
    ]
    assert payments(pay, 16)[-1] == ("2020-10-21", "189.10")


def test_same_day_changes_and_repeats(spark, service):
    # Made-up log: two changes on one day and an exact repeated event.
    plans = service[0]
    events = spark.createDataFrame(
        [(7, 0, d("2020-01-01")), (7, 2, d("2020-01-08")), (7, 1, d("2020-01-08")), (7, 4, d("2020-02-01")),
         (7, 4, d("2020-02-01")), (7, 0, d("2020-03-01"))],
        "customer_id bigint, plan_id bigint, start_date date",
    )
    h = sorted((r.start_date.isoformat(), r.plan_name, r.next_plan, r.past_plan) for r in S.plan_history(events, plans).collect())
    assert h == [
        ("2020-01-01", "trial", "basic monthly", None),
        ("2020-01-08", "basic monthly", "pro monthly", "trial"),
        ("2020-01-08", "pro monthly", "churn", "basic monthly"),
        ("2020-02-01", "churn", "churn", "pro monthly"),
        ("2020-02-01", "churn", "trial", "churn"),
        ("2020-03-01", "trial", None, "churn"),
    ]
