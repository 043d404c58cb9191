"""Explicit table schemas. Types are never inferred, so malformed values cannot change them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
LONG_ARRAY = ArrayType(LONG)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping from column name to data type."""
    return {field.name: field.dataType for field in schema}


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, failing before any data is read if one is missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name}: expected {dtype.simpleString()}, found {actual_types.get(name, 'no such column')}"
        for name, dtype in get_column_types(schema).items()
        if actual_types.get(name) != dtype.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*schema.names)


# Schemas of the ten raw catalogue exports. Numeric columns that need validation are read as strings.
RAW_CATALOG_SCHEMAS = {
    "tracks": build_schema(
        id=STRING,
        disc_number=INT,
        duration=INT,
        explicit=INT,
        audio_feature_id=STRING,
        name=STRING,
        preview_url=STRING,
        track_number=STRING,
        popularity=STRING,
        is_playable=STRING,
    ),
    "albums": build_schema(
        id=STRING,
        name=STRING,
        album_group=STRING,
        album_type=STRING,
        release_date=STRING,
        popularity=STRING,
    ),
    "artists": build_schema(
        name=STRING, id=STRING, popularity=STRING, followers=STRING
    ),
    "audio_features": build_schema(
        id=STRING,
        acousticness=DOUBLE,
        analysis_url=STRING,
        danceability=DOUBLE,
        duration=INT,
        energy=DOUBLE,
        instrumentalness=DOUBLE,
        key=INT,
        liveness=DOUBLE,
        loudness=DOUBLE,
        mode=INT,
        speechiness=DOUBLE,
        tempo=DOUBLE,
        time_signature=INT,
        valence=DOUBLE,
    ),
    "genres": build_schema(id=STRING),
    "r_albums_artists": build_schema(album_id=STRING, artist_id=STRING),
    "r_albums_tracks": build_schema(album_id=STRING, track_id=STRING),
    "r_artist_genre": build_schema(genre_id=STRING, artist_id=STRING),
    "r_track_artist": build_schema(track_id=STRING, artist_id=STRING),
    "playlist": build_schema(
        user_id=STRING, artistname=STRING, trackname=STRING, playlistname=STRING
    ),
}

# The 13 audio features, in column order.
AUDIO_TYPES = {
    name: dtype
    for name, dtype in get_column_types(RAW_CATALOG_SCHEMAS["audio_features"]).items()
    if dtype != STRING
}
AUDIO_COLUMNS = tuple(AUDIO_TYPES)

FEATURE_SCHEMA = build_schema(
    artist_id=STRING, track_id=STRING, genre=STRING, popularity=INT, **AUDIO_TYPES
)

USER_TRACK_KEY = ["user_id", "track_id"]

LOG_RECORD_SCHEMA = build_schema(
    record_offset=LONG,
    received_at=TimestampNTZType(),
    record_key=BINARY,
    record_value=BINARY,
)

EXPORT_LINE_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line=STRING)

RAW_TABLE_SCHEMAS = {
    **RAW_CATALOG_SCHEMAS,
    "app_log": LOG_RECORD_SCHEMA,
    "track_export_lines": EXPORT_LINE_SCHEMA,
    "playlist_imports": RAW_CATALOG_SCHEMAS["playlist"],
}
