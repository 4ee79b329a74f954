"""Tests for the tables published by the account jobs."""

from haberdash.accounts.users import process_signups
from haberdash.vocabulary import DEFAULT_NOTIFICATIONS
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values


def test_signup_applies_default_settings_and_is_idempotent(run, messy):
    result = run("user_signup_merge", messy)
    new_ids = set(values(result.rows, "new_id")) - {None}
    users = collect_rows(result.shop.users)
    assert_same_rows(
        [u for u in users if u["id"] not in new_ids], read_shop(messy)["shop_users"]
    )
    settings = [
        user["notification_settings"] for user in users if user["id"] in new_ids
    ]
    assert new_ids and settings == [DEFAULT_NOTIFICATIONS] * len(new_ids)
    _, new_accounts_df = process_signups(
        result.shop.requests("signup"), result.shop.users
    )
    assert new_accounts_df.isEmpty()


def test_account_closure_deletes_user_and_feedback_but_keeps_orders(run, messy):
    result = run("account_closure", messy)
    input_tables = read_shop(messy)
    closed_ids = {row["user_id"] for row in result.rows if row["outcome"] == "closed"}
    assert closed_ids
    for table, key in (("shop_users", "id"), ("product_feedback", "user_id")):
        remaining = [row for row in input_tables[table] if row[key] not in closed_ids]
        assert_same_rows(result.shop.table(table), remaining)
    assert_same_rows(result.shop.orders, input_tables["shop_orders"])


def test_accepted_reviews_are_inserted_with_sequential_ids(run, messy):
    result = run("review_intake", messy)
    max_id = max(
        r["id"] for r in read_shop(messy)["product_feedback"] if r["kind"] == "review"
    )
    accepted = [row for row in result.rows if row["outcome"] == "accepted"]
    numbered = enumerate(
        values(accepted, "seq", "user_id", "product_id"), start=max_id + 1
    )
    expected = [
        (review_id, user_id, product_id)
        for review_id, (_, user_id, product_id) in numbered
    ]
    inserted_df = result.shop.feedback.filter(f"kind = 'review' AND id > {max_id}")
    assert expected and values(inserted_df, "id", "user_id", "product_id") == expected
