"""Rendering entity references as text.

An entity renders as ``type:name (id)``. The type is ``entityType``, else
``type``, else ``?``; the name is ``name``, else ``entityName``, else ``?``; an
empty string counts as missing. The id is ``entityId`` unless that is null or 0,
in which case it is ``id``; a null id drops the parentheses. A null entity gives
an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apmlake.functions.text import blank_to_null

# Fields an entity reference may carry, in either of its two spellings.
ENTITY_FIELDS = ("entityType", "type", "name", "entityName", "entityId", "id")
ENTITY_STRUCT_DDL = ("struct<entityType:string,type:string,name:string,"
                     "entityName:string,entityId:bigint,id:bigint>")


def _render(entity: Column) -> Column:
    kind = F.coalesce(blank_to_null(entity["entityType"]), blank_to_null(entity["type"]), F.lit("?"))
    name = F.coalesce(blank_to_null(entity["name"]), blank_to_null(entity["entityName"]), F.lit("?"))
    ident = F.when(entity["entityId"].isNull() | (entity["entityId"] == 0), entity["id"]) \
        .otherwise(entity["entityId"])
    suffix = F.coalesce(F.concat(F.lit(" ("), ident.cast("string"), F.lit(")")), F.lit(""))
    return F.concat(kind, F.lit(":"), name, suffix)


def entity_text(entity: Column) -> Column:
    """One entity struct as text; null gives ''."""
    return F.when(entity.isNull(), F.lit("")).otherwise(_render(entity))


def entity_list_text(entities: Column) -> Column:
    """A list of entity structs joined by ``, `` in list order; null elements
    are skipped and a null or empty list gives ''."""
    rendered = F.transform(F.filter(entities, lambda e: e.isNotNull()), _render)
    return F.coalesce(F.array_join(rendered, ", "), F.lit(""))
