"""Schemas for match documents, deliveries and feed messages.

Every field is nullable. In all datasets derived from deliveries, ``team`` is the batting side.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Key columns for an innings, a position within an innings, and a delivery.
INNINGS_KEY = ["id", "team"]
POSITION_COLUMNS = ["over_no", "ball"]
DELIVERY_KEY = [*INNINGS_KEY, *POSITION_COLUMNS]

_STRING = StringType()
_LONG = LongType()
_STRING_ARRAY = ArrayType(_STRING)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_WICKETS = ArrayType(
    _struct(kind=_STRING, player_out=_STRING, fielders=ArrayType(_struct(name=_STRING)))
)

_INFO = _struct(
    balls_per_over=_LONG,
    city=_STRING,
    dates=_STRING_ARRAY,
    event=_struct(name=_STRING, stage=_STRING, match_number=_STRING, group=_STRING),
    gender=_STRING,
    match_type=_STRING,
    match_type_number=_STRING,
    officials=_struct(
        reserve_umpires=_STRING_ARRAY,
        tv_umpires=_STRING_ARRAY,
        umpires=_STRING_ARRAY,
        match_referees=_STRING_ARRAY,
    ),
    outcome=_struct(
        method=_STRING,
        result=_STRING,
        by=MapType(_STRING, _LONG),
        bowl_out=_STRING,
        eliminator=_STRING,
        winner=_STRING,
    ),
    overs=_LONG,
    player_of_match=_STRING_ARRAY,
    players=MapType(_STRING, _STRING_ARRAY),
    registry=MapType(_STRING, MapType(_STRING, _STRING)),
    season=_STRING,
    team_type=_STRING,
    teams=_STRING_ARRAY,
    toss=_struct(decision=_STRING, winner=_STRING),
    venue=_STRING,
)

_BALL = _struct(
    batter=_STRING,
    bowler=_STRING,
    non_striker=_STRING,
    runs=_struct(batter=_LONG, extras=_LONG, total=_LONG),
    extras=_struct(legbyes=_LONG, noballs=_LONG, wides=_LONG),
    wickets=_WICKETS,
)
_OVER = _struct(over=_LONG, deliveries=ArrayType(_BALL))

DOCUMENT_SCHEMA = _struct(
    meta=_struct(created=_STRING),
    info=_INFO,
    innings=ArrayType(_struct(team=_STRING, overs=ArrayType(_OVER))),
)

STAGED_FILE_SCHEMA = _struct(file_name=_STRING, body=_STRING)
LANDED_DOCUMENT_SCHEMA = StructType([*_struct(id=_STRING), *DOCUMENT_SCHEMA])
RAW_SCHEMA = StructType(
    [LANDED_DOCUMENT_SCHEMA[name] for name in ("id", "info", "innings", "meta")]
)
HEADER_SCHEMA = _struct(id=_STRING, match_date=_STRING, info=_INFO)

DELIVERY_SCHEMA = _struct(
    id=_STRING,
    meta_date=_STRING,
    team=_STRING,
    over_no=_LONG,
    ball=_LONG,
    batter=_STRING,
    bowler=_STRING,
    non_striker=_STRING,
    batter_runs=_LONG,
    extras=_LONG,
    total=_LONG,
    wickets=_WICKETS,
    wickets_kind=_STRING,
    wickets_player_out=_STRING,
    legbyes=_LONG,
    noballs=_LONG,
    wides=_LONG,
)

_ENVELOPE = _struct(
    msg_id=_LONG,
    bowled_at=TimestampType(),
    received_at=TimestampType(),
    voided=BooleanType(),
)
MESSAGE_SCHEMA = StructType([*_ENVELOPE, *DELIVERY_SCHEMA])
