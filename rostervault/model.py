"""Warehouse table definitions: schemas, constraints, comments and storage layout."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. Constraints are enforced by loaders and quality checks, not Parquet."""

    name: str
    type: str
    comment: str = ""
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    # SQL default expression, used when an insert into a catalog table omits the column.
    default: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Files are sorted by ``sort_by`` and partitioned by ``partition_by``. A partition column that
    is not in ``fields`` is derived from the date of ``sort_by``. With ``upserts``, a write
    replaces existing rows that have a matching ``key``.
    """

    name: str
    fields: tuple[Field, ...] = ()
    comment: str = ""
    key: tuple[str, ...] = ()
    sort_by: str | None = None
    partition_by: str | None = None
    upserts: bool = False

    @classmethod
    def of(cls, name: str, rows: DataFrame, **layout) -> "TableSpec":
        """Create a table spec from a DataFrame's schema."""
        return cls(name, tuple(Field(*column) for column in rows.dtypes), **layout)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def date_partition(self) -> str | None:
        """The derived date partition column, if the table has one."""
        return None if self.partition_by in self.columns else self.partition_by

    @property
    def partitioned_by_load(self) -> bool:
        """Whether each load writes to a single partition."""
        return self.partition_by in ("load_date", "batch_id")


CREATE, ADD, LEAVE = "create", "add", "leave"
# Known event types, in the order they are applied when timestamps tie.
EVENTS = (CREATE, ADD, LEAVE)
JOIN_EVENTS = (CREATE, ADD)

PAIR = ["group_id", "user_id"]
HUB_PAIR = ["hk_user_id", "hk_group_id"]
LINK_KEY = "hk_l_user_group_activity"
HISTORY_KEY = [LINK_KEY, "event", "event_dt"]

_INVITER = Field(
    "user_id_from", "bigint", "User who added this user; null if nobody did"
)
_EVENT = Field(
    "event",
    "string",
    "What happened: create, add or leave",
    max_length=10,
    allowed=EVENTS,
)
_USER_KEY = Field(
    "hk_user_id", "bigint", "Hash key of the user in h_users", required=True
)
_GROUP_KEY = Field(
    "hk_group_id", "bigint", "Hash key of the group in h_groups", required=True
)
_MESSAGE_KEY = Field(
    "hk_message_id", "bigint", "Hash key of the message", required=True
)
_LINK_KEY = Field(LINK_KEY, "bigint", "Hash key of the user-group pair", required=True)
_OBJECT_KEY = Field(
    "object_key", "string", "Path of the file within its bucket", required=True
)
_LINE_NO = Field(
    "line_no", "bigint", "Position of the line in its source, counted from 1"
)
_REJECT_FIELDS = (
    Field("rejected_data", "string", "The text that could not be loaded"),
    Field("rejected_reason", "string", "The first rule that the text broke"),
    Field("batch_id", "string", "Time of the load that rejected it"),
)
_LINEAGE_FIELDS = (
    Field(
        "load_dt",
        "timestamp_ntz",
        "When the row was loaded",
        default="localtimestamp()",
    ),
    Field(
        "load_src",
        "string",
        "System that the row came from",
        max_length=20,
        default="'s3'",
    ),
)
LINEAGE_COLUMNS = [field.name for field in _LINEAGE_FIELDS]
_BY_LOAD_DATE = {"sort_by": "load_dt", "partition_by": "load_date"}

# Log record fields, in source file order.
LOG_FIELDS = (
    Field("group_id", "bigint", "Business id of the group", required=True),
    Field("user_id", "bigint", "Business id of the user", required=True),
    _INVITER,
    _EVENT,
    Field("datetime", "timestamp_ntz", "When the event happened"),
)
LOG_COLUMNS = [field.name for field in LOG_FIELDS]

LOG_FILES = TableSpec(
    "log_files",
    (
        _OBJECT_KEY,
        Field(
            "arrived_at", "timestamp_ntz", "When the file was uploaded", required=True
        ),
        Field("content", "binary", "The bytes of the file", required=True),
    ),
    "Delivered files, packed one to a row",
    key=("object_key",),
)
FILE_MANIFEST = TableSpec(
    "file_manifest",
    (
        _OBJECT_KEY,
        Field(
            "filename",
            "string",
            "Name of the file in the landing folder",
            required=True,
        ),
        Field(
            "expected_size",
            "bigint",
            "Bytes that the sender declared; null or 0 if unknown",
        ),
    ),
    "The files that a delivery should hold",
)
RAW_GROUP_LOG = TableSpec(
    "raw_group_log",
    (_LINE_NO, *(replace(field, type="string") for field in LOG_FIELDS)),
    "An export of the log, split into text fields but not cleaned",
    key=("line_no",),
)
GROUP_LOG = TableSpec(
    "group_log",
    (*LOG_FIELDS, *_LINEAGE_FIELDS),
    "Staged log of users creating, joining and leaving groups, one row per delivered event",
    sort_by="datetime",
    partition_by="event_date",
)
# File loads also record each row's source file and line, so that every file can be reconciled.
TRACED_GROUP_LOG = replace(GROUP_LOG, fields=(*GROUP_LOG.fields, _OBJECT_KEY, _LINE_NO))
REJECTS = TableSpec(
    "group_log_rejects",
    (replace(_OBJECT_KEY, required=False), _LINE_NO, *_REJECT_FIELDS),
    "Input that could not be staged, kept for every load",
    partition_by="batch_id",
)
DIALOGS = TableSpec(
    "dialogs",
    (
        Field("message_id", "bigint", "Business id of the message", required=True),
        Field("user_id", "bigint", "Business id of the author"),
        Field("group_id", "bigint", "Business id of the group; null outside any group"),
        Field("message_ts", "timestamp_ntz", "When the message was sent"),
    ),
    "Message feed, one row per delivered message and group",
)
USER_HUB = TableSpec(
    "h_users",
    (
        _USER_KEY,
        Field("user_id", "bigint", "Business id of the user", required=True),
        *_LINEAGE_FIELDS,
    ),
    "Hub of users",
    key=("hk_user_id",),
    **_BY_LOAD_DATE,
)
GROUP_HUB = TableSpec(
    "h_groups",
    (
        _GROUP_KEY,
        Field("group_id", "bigint", "Business id of the group", required=True),
        Field("registration_dt", "timestamp_ntz", "When the group was registered"),
        *_LINEAGE_FIELDS,
    ),
    "Hub of groups",
    key=("hk_group_id",),
    **_BY_LOAD_DATE,
)
ACTIVITY_LINK = TableSpec(
    "l_user_group_activity",
    (_LINK_KEY, _USER_KEY, _GROUP_KEY, *_LINEAGE_FIELDS),
    "Link between a user and a group that the user created or joined",
    key=(LINK_KEY,),
    **_BY_LOAD_DATE,
)
AUTH_HISTORY = TableSpec(
    "s_auth_history",
    (
        _LINK_KEY,
        _INVITER,
        _EVENT,
        Field("event_dt", "timestamp_ntz", "When the event happened"),
        *_LINEAGE_FIELDS,
    ),
    "Satellite holding the events of each user-group link",
    **_BY_LOAD_DATE,
)
MESSAGE_AUTHORS = TableSpec(
    "l_user_message",
    (_USER_KEY, _MESSAGE_KEY, *_LINEAGE_FIELDS),
    "Link between a message and its author",
    key=("hk_user_id", "hk_message_id"),
    **_BY_LOAD_DATE,
)
MESSAGE_GROUPS = TableSpec(
    "l_groups_dialogs",
    (_GROUP_KEY, _MESSAGE_KEY, *_LINEAGE_FIELDS),
    "Link between a message and the group in which it was written",
    key=("hk_group_id", "hk_message_id"),
    **_BY_LOAD_DATE,
)
ERASURE_REQUESTS = TableSpec(
    "erasure_requests",
    (
        Field("user_id", "bigint", "Business id of the user", required=True),
        Field("requested_at", "timestamp_ntz", "When the user asked"),
    ),
    "Users who asked to have their data erased, one row per request",
)

LINKS_AND_SATELLITES = (ACTIVITY_LINK, AUTH_HISTORY, MESSAGE_AUTHORS, MESSAGE_GROUPS)
VAULT_TABLES = (USER_HUB, GROUP_HUB, *LINKS_AND_SATELLITES)
DELIVERED_TABLES = (LOG_FILES, FILE_MANIFEST, RAW_GROUP_LOG, DIALOGS, ERASURE_REQUESTS)
INPUT_TABLES = (*DELIVERED_TABLES, GROUP_LOG, *VAULT_TABLES)


@dataclass(frozen=True)
class ForeignKey:
    """Every ``column`` value in the child table must exist in the parent table."""

    name: str
    child: TableSpec
    parent: TableSpec
    column: str


FOREIGN_KEYS = (
    ForeignKey("link_user", ACTIVITY_LINK, USER_HUB, "hk_user_id"),
    ForeignKey("link_group", ACTIVITY_LINK, GROUP_HUB, "hk_group_id"),
    ForeignKey("history_link", AUTH_HISTORY, ACTIVITY_LINK, LINK_KEY),
)
