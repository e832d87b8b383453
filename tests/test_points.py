"""Points of every customer against a loop over their purchases."""

import datetime as dt

from patronage.operators import loyalty as L
from patronage.plans import loyalty_reports as jobs
from patronage.sources.tables import Dataset


def test_points_match_a_loop_over_purchases(spark, odd):
    data = Dataset(spark, odd)
    menu = {r.product_id: r for r in data.menu.collect()}
    joined = {r.customer_id: r.join_date for r in data.members.collect() if r.join_date}
    cutoff = dt.date.fromisoformat(str(L.POINTS_CUTOFF))
    every, member, promotion, customers = {}, {}, {}, set()

    def earn(totals, customer, item, factor):
        # A customer whose products all lack a price has no total rather than zero points.
        before = totals.setdefault(customer, None)
        if item.price is not None:
            totals[customer] = (before or 0) + item.price * 10 * factor

    for p in data.purchases.collect():
        if p.customer_id is None:
            continue
        customers.add(p.customer_id)
        item = menu.get(p.product_id)
        if item is None:
            continue
        bonus = 2 if item.product_name in L.BONUS_PRODUCTS else 1
        earn(every, p.customer_id, item, bonus)
        day, start = p.order_date, joined.get(p.customer_id)
        if day and start and day >= start:
            earn(member, p.customer_id, item, bonus)
            if day <= cutoff:
                earn(promotion, p.customer_id, item, 2 if (day - start).days < L.PROMOTION_DAYS else bonus)
    assert {r.customer_id: r.points for r in jobs.loyalty_points(spark, odd).collect()} == every
    assert {r.customer_id: r.points for r in jobs.member_points(spark, odd).collect()} == member
    labels = {c: "not member" if promotion.get(c) is None else str(promotion[c]) for c in customers}
    assert {r.customer_id: r.points for r in jobs.promotion_points(spark, odd).collect()} == labels
