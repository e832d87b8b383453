"""Customer profiles and the ranked ledger against loops over each customer's purchases."""

from collections import Counter, defaultdict

from patronage.plans import insight_reports, loyalty_reports
from patronage.sources.tables import Dataset
from tests.oracle import assert_schema


def _tables(spark, folder):
    d = Dataset(spark, folder)
    menu = {r.product_id: r for r in d.menu.collect()}
    return d.purchases.collect(), menu, {r.customer_id: r.join_date for r in d.members.collect()}


def test_profiles_sum_up_each_customer(spark, odd):
    got = insight_reports.customer_profile(spark, odd)
    assert_schema(
        got,
        "customer_id string, units bigint, known_units bigint, spend bigint, visit_days bigint, "
        "first_order_date date, last_order_date date, is_member boolean, join_date date, points bigint",
    )
    purchases, menu, members = _tables(spark, odd)
    by_customer = defaultdict(list)
    for p in purchases:
        if p.customer_id is not None:
            by_customer[p.customer_id].append(p)
    expected = set()
    for customer, rows in by_customer.items():
        dishes = [menu[p.product_id] for p in rows if p.product_id in menu]
        days = {p.order_date for p in rows} - {None}
        spend, on_sushi = (sum(d.price or 0 for d in dishes if only is None or d.product_name == only) for only in (None, "sushi"))
        expected.add(
            (customer, len(rows), len(dishes), spend, len(days), min(days, default=None), max(days, default=None))
            + (customer in members, members.get(customer), 10 * (spend + on_sushi))
        )
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_member_days_are_numbered_in_the_ledger(spark, odd):
    got = loyalty_reports.ranked_purchase_ledger(spark, odd)
    assert_schema(got, "customer_id string, order_date date, product_name string, price int, member string, ranking bigint")
    purchases, menu, members = _tables(spark, odd)

    def as_member(p):
        return bool(p.order_date and members.get(p.customer_id) and members[p.customer_id] <= p.order_date)

    days = defaultdict(set)
    for p in filter(as_member, purchases):
        days[p.customer_id].add(p.order_date)
    numbers = {c: {day: n for n, day in enumerate(sorted(found), 1)} for c, found in days.items()}
    expected = Counter()
    for p in purchases:
        dish, member = menu.get(p.product_id), as_member(p)
        expected[p.customer_id, p.order_date, dish and dish.product_name, dish and dish.price, "NY"[member], numbers[p.customer_id][p.order_date] if member else None] += 1
    assert Counter(map(tuple, got.collect())) == expected
