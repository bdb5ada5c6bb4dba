"""Identity resolution: group accounts that are transitively linked by shared person ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize


def build_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Return each account with its group id (the lowest account id in the group) and the group's size.

    Uses all rows of an account, including those that deduplication would drop. Connected components run on
    person ids, which are linked only when one account has several, so the graph stays small no matter how
    many accounts a person has.
    """
    id_pairs = raw_customers.where("customer_id IS NOT NULL").select(
        "customer_id", "customer_unique_id"
    )
    accounts = materialize(
        id_pairs.groupBy("customer_id").agg(F.min("customer_unique_id").alias("node")),
        "accounts",
    )
    components = connected_components(
        lookup_join(id_pairs, accounts, "customer_id"), "customer_unique_id", "node"
    )

    members = lookup_join(accounts, components, "node", "left").selectExpr(
        "customer_id", "coalesce(root, node) AS root"
    )
    groups = (
        members.where("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("n_accounts"))
        .join(
            components.groupBy("root").agg(count("*").alias("n_linked")), "root", "left"
        )
    )
    return lookup_join(members, groups, "root", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(n_accounts, 1) AS n_accounts",
        "IF(root IS NULL, 0, 1 + coalesce(n_linked, 0)) AS n_person_ids",
    )
