"""Ties between accounts: communities of restaurants and customers, names that differ by a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import normal_text

MOST_ROUNDS = 50


def restaurant_communities(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurants and customers in communities that mostly deal with each other, as (member, id, community).

    The communities maximise bipartite modularity: links inside a community
    beyond those that chance would give.  Restaurants start out grouped by city.
    With one side fixed, the best community of each member of the other side
    does not depend on its neighbours, so all of them move at once, and both
    sides take turns until nearly nobody moves.  Every turn is one join and one
    aggregation over the links; its result is checkpointed.
    """
    pairs = orders.where("customer_id IS NOT NULL").select("customer_id", "restaurant_id").distinct().join(restaurants.select("restaurant_id"), "restaurant_id", "left_semi").checkpoint()
    degree = lambda member: pairs.groupBy(member).agg(F.count(F.lit(1)).alias(f"{member}_links"))
    total = pairs.count()
    of_city = restaurants.groupBy(F.col("city").alias("of")).agg(F.min("restaurant_id").alias("community"))
    outlets = degree("restaurant_id").join(restaurants.select("restaurant_id", "city"), "restaurant_id").join(of_city, F.col("city").eqNullSafe(F.col("of")))
    outlets = outlets.select("restaurant_id", "restaurant_id_links", "community").checkpoint()
    customers = _best_communities(pairs, "customer_id", "restaurant_id", outlets, total, degree("customer_id").withColumn("community", F.lit(None).cast("long")))
    few = outlets.count() // 1000
    for _ in range(MOST_ROUNDS):
        moved = _best_communities(pairs, "restaurant_id", "customer_id", customers, total, outlets)
        changes = moved.join(outlets.withColumnRenamed("community", "before"), "restaurant_id").where(F.col("community") != F.col("before")).count()
        outlets, customers = moved, _best_communities(pairs, "customer_id", "restaurant_id", moved, total, customers)
        if changes <= few:
            break
    rows = [side.select(F.lit(name).alias("member"), F.col(f"{name}_id").alias("id"), "community") for name, side in (("customer", customers), ("restaurant", outlets))]
    return rows[0].unionByName(rows[1])


def _best_communities(pairs: DataFrame, member: str, other: str, others: DataFrame, total: int, before: DataFrame) -> DataFrame:
    """The community that suits each member best, given those of the other side.

    A community is worth the member's links to it less those expected by chance.
    A member that no community suits gets one of its own; of equal ones the
    member stays where it was.  `before` has the number of links of each member,
    so the links themselves are no more than pairs of ids.
    """
    sizes = others.groupBy("community").agg(F.sum(f"{other}_links").alias("size"))
    ties = pairs.join(others.select(other, "community"), other).groupBy(member, "community").agg(F.count(F.lit(1)).alias("n"))
    ties = ties.join(sizes, "community").join(before.withColumnRenamed("community", "_before"), member)
    worth = F.col("n") - F.col(f"{member}_links") * (F.col("size") / total)
    stays = F.coalesce(F.col("community") == F.col("_before"), F.lit(False))
    best = ties.groupBy(member, f"{member}_links").agg(F.max(F.struct(worth.alias("worth"), stays.alias("stays"), "community")).alias("best"))
    alone = F.xxhash64(F.lit(member), member)
    return best.select(member, f"{member}_links", F.when(F.col("best.worth") >= 0, F.col("best.community")).otherwise(alone).alias("community")).checkpoint()


def similar_customer_accounts(customers: DataFrame) -> DataFrame:
    """Pairs of names that one typing error tells apart, with the accounts of each.

    Names that differ by one added, missing or changed character, or by two
    swapped neighbours, agree once one character is taken out of the longer or of
    both.  So each name is filed under what remains without each of its
    characters, and only names filed alike are compared.
    """
    names = customers.select(normal_text(F.col("customer_name")).alias("name"), "customer_id").where(F.col("name") != "")
    names = names.groupBy("name").agg(F.count_distinct("customer_id").alias("accounts"))
    without = lambda name, n: F.concat(F.substring(name, F.lit(1), n - 1), F.substring(name, n + 1, F.length(name)))
    places = F.sequence(F.lit(0), F.length("name"))  # 0: the whole name
    filed = names.select("name", "accounts", F.explode(places).alias("at"))
    rest = F.when(F.col("at") == 0, F.col("name")).otherwise(without(F.col("name"), F.col("at")))
    filed = filed.select("name", "accounts", "at", F.substring("name", F.greatest("at", F.lit(1)), F.lit(1)).alias("out"), rest.alias("rest"))
    left, right = filed, filed.select(*[F.col(c).alias(f"other_{c}") for c in filed.columns])
    same = (F.col("rest") == F.col("other_rest")) & (F.col("name") < F.col("other_name"))
    return left.join(right, same & _one_error(F.col("at"), F.col("other_at"), F.col("out") == F.col("other_out"))).select("name", "other_name", "accounts", "other_accounts").distinct()


def _one_error(at: Column, other_at: Column, same_character: Column) -> Column:
    """Whether two names that agree without the characters at these places differ by a single error; 0 takes out none."""
    added = (at == 0) | (other_at == 0)
    swapped = (F.abs(at - other_at) == 1) & same_character
    return added | (at == other_at) | swapped
