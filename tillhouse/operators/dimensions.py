"""Café and menu dimensions, with join keys renamed to match the fact tables for `join_dimension`."""

from pyspark.sql import DataFrame

from tillhouse.operators.enrich import enrich_cafes, enrich_menu


def cafe_dimension(cafes: DataFrame, *columns: str) -> DataFrame:
    """Return `establishment_id` and the requested enriched columns, with `name` renamed to `cafe_name`."""
    column_mapping = {"id": "establishment_id", "name": "cafe_name"}
    return (
        enrich_cafes(cafes)
        .withColumnsRenamed(column_mapping)
        .select("establishment_id", *columns)
    )


def menu_dimension(menu: DataFrame, *columns: str) -> DataFrame:
    """Return `menu_item_id` and the requested enriched columns, with `name` renamed to `item_name`."""
    column_mapping = {"id": "menu_item_id", "name": "item_name"}
    return (
        enrich_menu(menu)
        .withColumnsRenamed(column_mapping)
        .select("menu_item_id", *columns)
    )
