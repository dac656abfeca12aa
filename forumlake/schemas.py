"""Column types of the eight dump tables, and what silver drops from them.

Dump files carry no types. Bronze columns are typed by name from these
declarations; an attribute not declared here is kept as a string. Times are
``timestamp_ntz``: wall-clock times as written, milliseconds kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()

# Bronze column types per dump table, in the order the tables list them.
BRONZE_TYPES: dict[str, list[tuple[str, T.DataType]]] = {
    "Badges": [("id", L), ("user_id", L), ("name", S), ("date", TS), ("class", I),
               ("tag_based", B)],
    "Comments": [("id", L), ("post_id", L), ("score", I), ("text", S), ("creation_date", TS),
                 ("user_display_name", S), ("user_id", L), ("content_license", S)],
    "PostHistory": [("id", L), ("post_history_type_id", I), ("post_id", L), ("revision_guid", S),
                    ("creation_date", TS), ("user_id", L), ("user_display_name", S),
                    ("comment", S), ("text", S), ("content_license", S)],
    "PostLinks": [("id", L), ("creation_date", TS), ("post_id", L), ("related_post_id", L),
                  ("link_type_id", I)],
    "Posts": [("id", L), ("post_type_id", I), ("accepted_answer_id", L), ("parent_id", L),
              ("creation_date", TS), ("score", I), ("view_count", I), ("body", S),
              ("owner_user_id", L), ("owner_display_name", S), ("last_editor_user_id", L),
              ("last_edit_date", TS), ("last_activity_date", TS), ("title", S), ("tags", S),
              ("answer_count", I), ("comment_count", I), ("favorite_count", I),
              ("closed_date", TS), ("community_owned_date", TS), ("content_license", S)],
    "Tags": [("id", L), ("tag_name", S), ("count", I), ("excerpt_post_id", L),
             ("wiki_post_id", L), ("is_moderator_only", B), ("is_required", B)],
    "Users": [("id", L), ("reputation", I), ("creation_date", TS), ("display_name", S),
              ("last_access_date", TS), ("website_url", S), ("location", S), ("about_me", S),
              ("views", I), ("up_votes", I), ("down_votes", I), ("profile_image_url", S),
              ("account_id", L)],
    "Votes": [("id", L), ("post_id", L), ("vote_type_id", I), ("user_id", L),
              ("bounty_amount", I), ("creation_date", TS)],
}

# Free-text columns each table drops on the way from bronze to silver.
SILVER_DROPS: dict[str, list[str]] = {
    "Badges": [],
    "Comments": ["text", "user_display_name"],
    "PostHistory": ["revision_guid", "text", "user_display_name", "comment"],
    "PostLinks": [],
    "Posts": ["body", "title", "tags"],
    "Tags": [],
    "Users": ["about_me", "location", "profile_image_url", "website_url"],
    "Votes": [],
}


def bronze_schema(table: str) -> T.StructType:
    """Declared bronze schema of a dump table, with ``archive_id`` last."""
    fields = [T.StructField(n, t, True) for n, t in BRONZE_TYPES[table]]
    return T.StructType(fields + [T.StructField("archive_id", S, True)])


def column_type(table: str, column: str) -> T.DataType:
    """Declared type of a bronze column; undeclared columns are strings."""
    return dict(BRONZE_TYPES.get(table, [])).get(column, S)


# Dump attributes whose CamelCase form is not the plain inverse of their column.
_ATTRIBUTE_EXCEPTIONS = {"revision_guid": "RevisionGUID"}


def dump_attribute(column: str) -> str:
    """The dump attribute a declared bronze column comes from: post_type_id -> PostTypeId."""
    if column in _ATTRIBUTE_EXCEPTIONS:
        return _ATTRIBUTE_EXCEPTIONS[column]
    return "".join(part[:1].upper() + part[1:] for part in column.split("_"))
