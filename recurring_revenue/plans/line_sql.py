"""Parts that the SQL statements of several line reports begin with."""

# Lines with their subscription and product. A value is the yearly amount in
# whole cents, halves rounded away from zero.
PRICED_LINES = """
priced as (
    select l.subscription_line_id, s.subscription_id, s.account_id, s.currency, p.product_family, p.is_arr_eligible as flagged,
           l.line_start_date as l0, s.start_date as s0, l.line_end_date as l1, s.end_date as s1,
           sign(l.net_amount_per_period) * ((abs(cast(l.net_amount_per_period * 100 as hugeint)) * 24 + l.billing_interval_months)
               // (2 * nullif(l.billing_interval_months, 0))) as cents
    from subscription_lines l
    join subscriptions s on s.subscription_id = l.subscription_id
    join products p on p.product_id = l.product_id
),
served as (
    select *, greatest(l0, s0) as first_day, least(l1, s1) as last_day from priced
    where l0 is not null and s0 is not null and l1 is not null and s1 is not null and flagged
),
months as (
    select last_day(cast(m as date)) as month_end, cast(m as date) as month_start
    from unnest(generate_series(date '2020-01-01', date '2026-10-01', interval 1 month)) as t(m)
)"""
