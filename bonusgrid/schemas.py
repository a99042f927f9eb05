"""Table schemas and key column definitions."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(14, 2)
MONEY_TOTAL = DecimalType(22, 2)
RATE = DecimalType(12, 6)
EXACT_MONEY = DecimalType(18, 6)

# A series is a location, consumption and feed that the portal ranks daily. A ranking is one day of
# a series. A snapshot is all rankings of a feed on one day. A run is one calculation on one day.
CALCULATION_ID = "bonuscalculation1_id"
CAMPAIGN_ID = "bonuscampaign_id"
LOCATION_KEY = ("zip", "city")
SNAPSHOT_KEY = ("snapshot_date", "feed")
SERIES_KEY = (*LOCATION_KEY, "consumption", "feed")
RANKING_KEY = (*SERIES_KEY, "snapshot_date")
# The ranking key columns in report order.
RANKING_OUTPUT_COLUMNS = ("feed", "snapshot_date", *LOCATION_KEY, "consumption")
RUN_KEY = ("date_calculated", CALCULATION_ID)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OFFER_COLUMNS = dict(
    snapshot_date=DATE,
    feed=TEXT,
    export_date=TEXT,
    commodity=TEXT,
    target_group=TEXT,
    prices_net=FLAG,
    consumption=BIGINT,
    zip=TEXT,
    city=TEXT,
    households=BIGINT,
    offer_rank=BIGINT,
    provider=TEXT,
    tariff_name=TEXT,
    price_sum_net=MONEY,
    basic_rate=MONEY,
    kwh_sum=MONEY,
    nc_bonus=MONEY,
    i_bonus=MONEY,
    kwh_rate=RATE,
)

OFFERS_SCHEMA = struct_of(**_OFFER_COLUMNS)

RESULTS_SCHEMA = struct_of(
    pid=TEXT,
    zip=TEXT,
    city=TEXT,
    consumption_from=BIGINT,
    consumption_until=BIGINT,
    nc=MONEY,
    ib=MONEY,
    bonuscampaign_id=BIGINT,
    bonuscalculation1_id=BIGINT,
    date_calculated=DATE,
)

BILLING_SCHEMA = struct_of(
    inserted=TimestampType(),
    department_responsible=TEXT,
    billing_name=TEXT,
    amount=BIGINT,
)

TABLE_SCHEMAS = {
    "market_snapshots": struct_of(offer_id=BIGINT, **_OFFER_COLUMNS),
    "feed_archives": struct_of(
        archive_id=BIGINT,
        file_name=TEXT,
        lot_id=BIGINT,
        received_at=TimestampType(),
        zip_bytes=BinaryType(),
    ),
    "feed_lines": struct_of(
        src_file=TEXT, feed=TEXT, snapshot_date=DATE, line_no=BIGINT, line_text=TEXT
    ),
    "bonus_results": RESULTS_SCHEMA,
    "area_assignment": struct_of(
        zip=TEXT, city=TEXT, area_collection=TEXT, area_type=TEXT
    ),
    "area_definition": struct_of(
        area_collection=TEXT,
        commodity=TEXT,
        available_bonus_from=DATE,
        available_bonus_until=DATE,
    ),
    "tariffs_available": struct_of(
        pid=TEXT,
        tariff_name=TEXT,
        commodity=TEXT,
        area_collection=TEXT,
        tac_id=TEXT,
        basicrate=MONEY,
        basicrate_margin=MONEY,
        kwhrate=RATE,
        kwhrate_margin=RATE,
        consumption_from=BIGINT,
        consumption_until=BIGINT,
        available_bonus_from=DATE,
        available_bonus_until=DATE,
    ),
    "bonus_calculation_1": struct_of(
        bonuscalculation1_id=BIGINT,
        product_ext_name=TEXT,
        costmodelinternal_name=TEXT,
        costmodelprovision_name=TEXT,
        handle_area_types_diff=FLAG,
        bonuscampaign_id=BIGINT,
        feed=TEXT,
        suffix=TEXT,
    ),
    "bonus_calculation_2_market": struct_of(
        bonuscalculation1_id=BIGINT,
        area_type=TEXT,
        consumption_from=BIGINT,
        consumption_until=BIGINT,
        abssteps=MONEY,
        max_bonus_sum_percentage=RATE,
        max_bonus_sum_abs=MONEY,
        max_bonus_nc_percentage=RATE,
        max_bonus_nc_abs=MONEY,
        min_bonus_ib_abs=MONEY,
        max_bonus_ib_abs=MONEY,
        highest_rank=BIGINT,
        lowest_rank=BIGINT,
        maxamortisation=RATE,
    ),
    "cost_model_internal": struct_of(
        costmodelinternal_name=TEXT,
        costmodelinternal_oneoff=MONEY,
        costmodelinternal_pa=MONEY,
        costmodelinternal_bonus_validfrom=DATE,
        costmodelinternal_bonus_validuntil=DATE,
    ),
    "cost_model_provision": struct_of(
        costmodelprovision_name=TEXT,
        consumption_from=BIGINT,
        consumption_until=BIGINT,
        costmodelprovision_oneoff=MONEY,
        costmodelprovision_pa=MONEY,
        costmodelprovision_bonus_validfrom=DATE,
        costmodelprovision_bonus_validuntil=DATE,
    ),
    "signups": struct_of(
        signup_id=BIGINT,
        signup_date=DATE,
        pid=TEXT,
        zip=TEXT,
        city=TEXT,
        consumption=BIGINT,
        feed=TEXT,
    ),
    "app_users": struct_of(user_id=BIGINT, suffix=TEXT, email_canonical=TEXT),
}
