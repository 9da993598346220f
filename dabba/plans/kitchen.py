"""What the kitchen has to do: instructions per order line and ingredients used per day.

Recipes and customisations are comma lists of ingredient ids.  A positive
whole number without sign names an ingredient; any other piece names none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.functions.cleaning import ColumnLike, _col, id_list
from dabba.plans.delivery import delivered_lines

#: Up to this many ingredients, their names travel inside the query plan; beyond it they are joined.
NAMES_IN_PLAN = 1000


def ingredients_per_unit(recipe: ColumnLike, exclusions: ColumnLike, extras: ColumnLike) -> Column:
    """Ids that one unit uses: its recipe without the exclusions, then every extra.

    An extra is one more unit of its ingredient, also if the recipe has it or
    the exclusions name it.  Missing lists count as empty.
    """
    none = F.array().cast("array<bigint>")
    lists = [F.coalesce(id_list(c), none) for c in (recipe, exclusions, extras)]
    return F.concat(F.array_except(lists[0], lists[1]), lists[2])


def daily_ingredient_use(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Units of each ingredient used per order date in delivered items, to plan purchases.

    Lines are counted per date, item and customisation first, so the lists are
    read once for each and not once per line.  Lines without order time have a
    NULL date of their own; ids that are no ingredient are left out.
    """
    counted = (
        delivered_lines(lines, deliveries)
        .groupBy(F.to_date("order_ts").alias("order_date"), "item_id", "exclusions", "extras")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    made = counted.join(recipes.select("item_id", "ingredient_ids"), "item_id", "left")
    used = made.select(
        "order_date", "n_lines", F.explode(ingredients_per_unit("ingredient_ids", "exclusions", "extras")).alias("ingredient_id")
    )
    units = used.groupBy("order_date", "ingredient_id").agg(F.sum("n_lines").alias("n_units"))
    return units.join(ingredients, "ingredient_id").select("order_date", "ingredient_id", "ingredient_name", "n_units")


def is_note(c: ColumnLike) -> Column:
    """True for free text: it has a letter and is not just 'nan' or 'null' in any case."""
    c = _col(c)
    return c.rlike(r"\p{L}") & ~F.lower(F.trim(c)).isin("nan", "null")


def _shown(names: Column) -> Column:
    """An instruction from an array of names; NULL when it is empty or NULL."""
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def _translated_in_plan(names: dict[int, str]) -> dict[str, Column]:
    lookup = F.create_map(*[F.lit(part) for pair in names.items() for part in pair]) if names else None

    def name(i: Column) -> Column:
        return F.coalesce(F.try_element_at(lookup, i), i.cast("string")) if names else i.cast("string")

    def instruction(c: str) -> Column:
        ids = F.array_sort(id_list(c))
        return F.when(is_note(c), F.trim(F.col(c))).otherwise(_shown(F.transform(ids, name)))

    return {c: instruction(c) for c in ("exclusions", "extras")}


def _translated_by_join(lines: DataFrame, named: DataFrame) -> DataFrame:
    """``(text, shown)`` for every distinct customisation text that names ingredients."""
    texts = lines.select(F.explode(F.array("exclusions", "extras")).alias("text")).where(~is_note("text")).distinct()
    ids = texts.select("text", F.explode(id_list("text")).alias("ingredient_id"))
    name = F.coalesce("name", F.col("ingredient_id").cast("string"))
    parts = ids.join(named, "ingredient_id", "left").select("text", F.struct("ingredient_id", name.alias("name")).alias("part"))
    return parts.groupBy("text").agg(_shown(F.sort_array(F.collect_list("part")).getField("name")).alias("shown"))


def kitchen_tickets(
    lines: DataFrame, menu: DataFrame, ingredients: DataFrame, names_in_plan: int = NAMES_IN_PLAN
) -> DataFrame:
    """One readable instruction per order line: item name, what to leave out, what to add.

    Notes are shown whole.  Lists show each ingredient's name once, in order of
    id, so '6, 2' and '2,6' read alike; an id without a name shows as its
    number.  Up to ``names_in_plan`` ingredients are looked up where the lines
    are read, without a shuffle.  Beyond that, each distinct list is translated
    once and joined to the lines.
    """
    named = ingredients.select("ingredient_id", F.trim("ingredient_name").alias("name")).where("name IS NOT NULL")
    items = menu.select("item_id", F.trim("item_name").alias("item_name"))
    tickets = lines.select("order_id", "item_id", "exclusions", "extras").join(items, "item_id", "left")
    few = named.limit(names_in_plan + 1).collect()
    if len(few) <= names_in_plan:
        shown = _translated_in_plan({row["ingredient_id"]: row["name"] for row in few})
    else:
        translated = _translated_by_join(lines, named)
        for c in ("exclusions", "extras"):
            found = translated.select(F.col("text").alias(c), F.col("shown").alias(f"{c}_shown"))
            tickets = tickets.join(found, c, "left")
        shown = {c: F.when(is_note(c), F.trim(F.col(c))).otherwise(F.col(f"{c}_shown")) for c in ("exclusions", "extras")}
    return tickets.select(
        "order_id", "item_id", "item_name", shown["exclusions"].alias("leave_out"), shown["extras"].alias("add_on")
    )
