"""Column expressions for building JSON:API requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, record
from songshelf.site import Site


def document(*, keep_nulls: bool = True, **resource: Column | str) -> Column:
    """Serialize a JSON:API document with the given members under ``data``."""
    return F.to_json(
        record(data=record(**resource)),
        {"ignoreNullFields": str(not keep_nulls).lower()},
    )


def to_one_relationship(
    resource_type: str, target_id: Column | str, **extra_members: Column
) -> Column:
    """Build a to-one relationship with a single resource identifier."""
    return record(data=record(type=resource_type, id=target_id, **extra_members))


def to_many_relationship(resource_type: str, target_ids: ColumnOrName) -> Column:
    """Build a to-many relationship, preserving the order of the ids."""
    return record(
        data=F.transform(
            target_ids, lambda target_id: record(type=resource_type, id=target_id)
        )
    )


def to_one_or_many_relationship(resource_type: str, target_ids: Column) -> Column:
    """Build a to-one relationship for one id or a to-many relationship for several. Return null for no ids."""
    identifiers = to_many_relationship(resource_type, target_ids)["data"]
    count = F.array_size(target_ids)
    data = F.when(count == 1, F.to_variant_object(F.get(identifiers, 0))).otherwise(
        F.to_variant_object(identifiers)
    )
    return F.when(count > 0, record(data=data))


def child_relationship(resource_type: str, entries: ColumnOrName) -> Column:
    """Build a relationship to child records from an array of ``(id, target_revision_id)`` structs."""

    def to_identifier(entry: Column) -> Column:
        return record(
            type=resource_type,
            id=entry["id"],
            meta=record(target_revision_id=entry["target_revision_id"]),
        )

    return record(data=F.transform(entries, to_identifier))


def request(
    method: str, path: Column | str, body: Column | None = None
) -> list[Column]:
    """Build the ``method``, ``path`` and ``body`` columns of a request."""
    return [
        F.lit(method).alias("method"),
        F.lit(path).alias("path"),
        F.lit(body).cast("string").alias("body"),
    ]


def create_request(
    site: Site, resource_type: str, *, keep_nulls: bool = True, **members: Column
) -> list[Column]:
    """Build the columns of a POST request that creates a resource with the given members."""
    body = document(keep_nulls=keep_nulls, type=resource_type, **members)
    return request("POST", site.endpoint(resource_type) + "/", body)


def patch_request(
    site: Site,
    resource_type: str,
    target_id: Column,
    *,
    keep_nulls: bool = True,
    **members: Column
) -> list[Column]:
    """Build the columns of a PATCH request that updates only the given members of a resource."""
    body = document(keep_nulls=keep_nulls, type=resource_type, id=target_id, **members)
    return request("PATCH", _resource_path(site, resource_type, target_id), body)


def delete_request(site: Site, resource_type: str, target_id: Column) -> list[Column]:
    """Build the columns of a DELETE request for a resource."""
    return request("DELETE", _resource_path(site, resource_type, target_id))


def upload_request(path: Column | str, asset_path: Column) -> list[Column]:
    """Build an upload's ``method``, ``path`` and ``content_disposition`` columns. The body is the file itself."""
    disposition = F.concat(F.lit('file; filename="'), asset_path, F.lit('"'))
    return [
        F.lit("POST").alias("method"),
        F.lit(path).alias("path"),
        disposition.alias("content_disposition"),
    ]


def _resource_path(site: Site, resource_type: str, target_id: Column) -> Column:
    return F.concat(F.lit(site.endpoint(resource_type) + "/"), target_id)
