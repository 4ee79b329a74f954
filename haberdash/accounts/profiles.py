"""Apply changes to account profiles, admin rights and notification settings in arrival order.

Requests can depend on other accounts in two ways: admins grant and revoke each other's rights, and
an email or username released by one account can be claimed by another. Only accounts linked by such
dependencies are replayed sequentially, per connected component. Everything else is computed with
running aggregates per account.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from haberdash.accounts.users import EMAIL_PATTERN, UNIQUE_FIELDS, default_notifications
from haberdash.functions.values import first_match, is_empty, is_true
from haberdash.operators.changes import update_from
from haberdash.operators.components import connected_components
from haberdash.operators.joins import flag_matching, lookup_join, union_all
from haberdash.operators.replay import RowIterator, replay
from haberdash.operators.running import last_before, sum_before, with_running_aggregates
from haberdash.operators.upkeep import APPLIED, is_applied
from haberdash.payments.events import is_kind
from haberdash.sources.journal import OrderedJournal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import DEFAULT_NOTIFICATIONS, SERVICE_FEED

REQUEST_KINDS = ("profile", "role", "settings", "toggle")
PROFILE_FIELDS = ("username", "email", "first_name", "last_name")
ACCOUNT_FIELDS = (*PROFILE_FIELDS, "is_admin", "notification_settings")
NOTIFICATION_FLAGS = tuple(DEFAULT_NOTIFICATIONS)


def update_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each request's account_id and outcome, plus the resulting `ACCOUNT_FIELDS` if applied."""
    prepared = requests.select(
        "seq",
        "kind",
        "user_id",
        _target_account_id(),
        "is_admin",
        "setting",
        "settings",
        "profile.*",
    )
    callers = users.select(
        col("id").alias("user_id"), is_true("is_admin").alias("was_admin")
    )
    accounts = users.withColumnRenamed("id", "account_id")
    prepared = flag_matching(
        lookup_join(prepared, callers, "user_id"), accounts, "account_id", "found"
    )
    prepared = _with_admin_flag(materialize(prepared))

    is_malformed = first_match(
        (
            is_kind("profile"),
            is_empty("username") | ~is_true(col("email").rlike(EMAIL_PATTERN)),
        ),
        (is_kind("role"), col("is_admin").isNull()),
        (is_kind("toggle"), ~is_true(col("setting").isin(*NOTIFICATION_FLAGS))),
    )
    rejection_reason = first_match(
        (col("was_admin").isNull(), "no_user"),
        (is_kind("role") & ~col("by_admin"), "not_admin"),
        (is_malformed, "invalid"),
        (~col("by_admin") & ~col("user_id").eqNullSafe(col("account_id")), "forbidden"),
        (~col("found"), "not_found"),
    )
    validated = materialize(prepared.withColumn("problem", rejection_reason))
    conflicts = _find_unique_conflicts(
        validated.filter(is_kind("profile") & col("problem").isNull()), accounts
    )
    outcome = coalesce("problem", "clash", lit(APPLIED))
    evaluated = validated.join(conflicts, "seq", "left").withColumn("outcome", outcome)
    account_states = _compute_account_states(evaluated.filter(is_applied()), accounts)
    return evaluated.select("seq", "account_id", "outcome").join(
        account_states, "seq", "left"
    )


def user_profile_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply profile, role and notification changes, rejecting emails and usernames already in use.

    A request is rejected as late only if a newer one has changed the same field group of its
    account. A late-arriving admin revocation therefore still applies, even if the account's
    settings have changed in the meantime.
    """
    shop = Shop.open(spark, data_dir)
    target_key = [_target_account_id(), _field_group()]
    journal = OrderedJournal(
        shop,
        "account_updates",
        SERVICE_FEED,
        kinds=REQUEST_KINDS,
        target=target_key,
        successes=[APPLIED],
    )
    outcomes = materialize(update_accounts(journal.timely(), shop.users))
    latest_states = (
        outcomes.filter(is_applied())
        .groupBy(col("account_id").alias("id"))
        .agg(max_by(struct(*ACCOUNT_FIELDS), "seq").alias("last"))
        .select("id", "last.*")
    )
    users = update_from(shop.users, latest_states, "id")
    return journal.publish(output_dir, outcomes, [APPLIED], {"shop_users": users})


def _target_account_id() -> Column:
    """Return the ID of the account that a request targets."""
    explicit_target = when(is_kind("profile", "role"), col("target_user_id"))
    return explicit_target.otherwise(col("user_id")).alias("account_id")


def _field_group() -> Column:
    """Return the field group that a request changes: profile, role or settings."""
    return when(is_kind("toggle"), "settings").otherwise(col("kind")).alias("aspect")


def _with_admin_flag(requests: DataFrame) -> DataFrame:
    """Add `by_admin`: whether the caller is an admin at the time of the request."""

    def apply_role_changes(rows: RowIterator) -> RowIterator:
        is_admin_by_user = {}
        for row in rows:
            if is_admin_by_user.get(row["user_id"], row["was_admin"]):
                is_admin_by_user[row["account_id"]] = row["is_admin"]
                yield {
                    "seq": row["seq"],
                    "user_id": row["account_id"],
                    "right": row["is_admin"],
                }

    role_requests = requests.filter(is_kind("role") & col("found")).dropna(
        subset=["is_admin", "was_admin"]
    )
    grant_targets = role_requests.filter("is_admin").select(
        col("account_id").alias("user_id")
    )
    candidates = materialize(
        flag_matching(role_requests, grant_targets, "user_id", "nominated")
        .filter(col("was_admin") | col("nominated"))
        .select("seq", "user_id", "account_id", "is_admin", "was_admin")
    )
    components = connected_components(candidates.select("user_id", "account_id"))
    with_component = lookup_join(
        candidates, components.withColumnRenamed("node", "user_id"), "user_id"
    )
    with_component = with_component.withColumn("root", coalesce("root", "user_id"))
    role_changes = replay(
        with_component,
        ["root"],
        apply_role_changes,
        "seq bigint, user_id bigint, right boolean",
    )

    is_request = col("kind").isNotNull()
    with_previous = with_running_aggregates(
        union_all([requests, role_changes]),
        ["seq", ~is_request],
        ["user_id"],
        held=last_before("right"),
    )
    return with_previous.filter(is_request).withColumn(
        "by_admin", coalesce("held", "was_admin")
    )


def _find_unique_conflicts(
    profile_requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the seq of each profile request for a value that another account owns at that point."""

    def detect_conflicts(rows: RowIterator) -> RowIterator:
        values_by_account, owners_by_value = {}, {}
        for row in rows:
            account_id, requested_values = row["account_id"], [
                (name, row[name]) for name in UNIQUE_FIELDS
            ]
            is_taken = any(
                owners_by_value.get(value, set()) - {account_id}
                for value in requested_values
            )
            if is_taken and row["seq"] is not None:
                yield {"seq": row["seq"], "clash": "taken"}
                continue
            for value in values_by_account.get(account_id, []):
                owners_by_value[value].remove(account_id)
            for value in requested_values:
                owners_by_value.setdefault(value, set()).add(account_id)
            values_by_account[account_id] = requested_values

    states = union_all([accounts, profile_requests]).select(
        "seq", "account_id", *UNIQUE_FIELDS
    )
    claim_key = ["field", "value"]
    claims = states.select(
        "account_id", posexplode(array(*UNIQUE_FIELDS)).alias(*claim_key)
    )
    min_account_ids = claims.groupBy(claim_key).agg(F.min("account_id").alias("rival"))
    components = connected_components(
        lookup_join(claims, min_account_ids, claim_key).select("account_id", "rival")
    )
    members = components.select(
        explode(array("node", "root")).alias("account_id"), "root"
    )
    conflict_candidates = lookup_join(states, members.distinct(), "account_id", "inner")
    return replay(
        conflict_candidates, ["root"], detect_conflicts, "seq bigint, clash string"
    )


def _compute_account_states(
    applied_requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the account's `ACCOUNT_FIELDS` immediately after each applied request.

    A flag's value is its last assigned value, inverted once per subsequent toggle. XORing each
    assignment with the parity of the toggles before it lets the value be computed as the last
    assignment XOR the parity of all toggles so far.
    """
    is_toggle = {
        flag: is_true(is_kind("toggle") & (col("setting") == flag))
        for flag in NOTIFICATION_FLAGS
    }
    prior_counts = {
        f"{flag}_toggles": sum_before(is_toggle[flag].cast("int"))
        for flag in NOTIFICATION_FLAGS
    }
    toggle_counts = {
        flag: col(f"{flag}_toggles") + is_toggle[flag].cast("int")
        for flag in NOTIFICATION_FLAGS
    }

    def apply_toggle_parity(flags: Column, flag: str) -> Column:
        return is_true(flags[flag]) != (toggle_counts[flag] % 2 == 1)

    assignments = {name: when(is_kind("profile"), col(name)) for name in PROFILE_FIELDS}
    assignments["is_admin"] = when(is_kind("role"), col("is_admin"))
    untoggled = struct(
        *(
            apply_toggle_parity(col("settings"), flag).alias(flag)
            for flag in NOTIFICATION_FLAGS
        )
    )
    assignments["notification_settings"] = when(is_kind("settings"), untoggled)
    last_assignments = {
        f"last_{name}_set": last_before(value) for name, value in assignments.items()
    }
    with_counts = with_running_aggregates(
        applied_requests, ["seq"], ["account_id"], **prior_counts
    )
    with_previous = with_running_aggregates(
        with_counts, ["seq"], ["account_id"], **last_assignments
    )

    new_values = {
        name: coalesce(value, f"last_{name}_set", f"stored.{name}")
        for name, value in assignments.items()
    }
    base_settings = coalesce(
        new_values["notification_settings"], default_notifications()
    )
    flags = (
        when(toggle_counts[flag] > 0, apply_toggle_parity(base_settings, flag))
        .otherwise(base_settings[flag])
        .alias(flag)
        for flag in NOTIFICATION_FLAGS
    )
    has_settings = new_values["notification_settings"].isNotNull() | (
        greatest(*toggle_counts.values()) > 0
    )
    new_values["notification_settings"] = when(has_settings, struct(*flags))
    initial_states = accounts.select(
        "account_id", struct(*ACCOUNT_FIELDS).alias("stored")
    )
    return lookup_join(with_previous, initial_states, "account_id").select(
        "seq", *(value.alias(name) for name, value in new_values.items())
    )
