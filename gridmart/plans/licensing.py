"""Insert newly licensed distributors into the distributor dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.logic import case_when
from gridmart.operators.constraints import row_violation_checks
from gridmart.operators.versions import first_per_key
from gridmart.sources.batches import compute_content_id
from gridmart.sources.layouts import DISCO_FILINGS
from gridmart.warehouse.model import DIM_DISCO
from gridmart.warehouse.star import REASON
from gridmart.warehouse.store import Warehouse

FILING_ORDER = ("filed_at", "filing_id")


def apply_filings(warehouse: Warehouse, filings: DataFrame) -> None:
    """Insert each new distributor from its earliest valid filing and quarantine invalid filings.

    A filing is rejected if its name or region is missing or a string exceeds its maximum length.
    An invalid privatisation year does not cause rejection; it is stored as unknown.
    """
    fields_to_validate = [
        field for field in DIM_DISCO.attributes if field.name != "privatised_year"
    ]
    validated_df = filings.withColumn(
        REASON, case_when(row_violation_checks(filings, fields_to_validate))
    )

    quarantine = warehouse.quarantine("disco_filings", DISCO_FILINGS)
    batch_id = compute_content_id(filings)
    existing_rejects_df = quarantine.read_except([batch_id])
    new_rejects_df = validated_df.filter(F.isnotnull(REASON)).join(
        existing_rejects_df, "filing_id", "left_anti"
    )
    quarantine.write(new_rejects_df, batch_id)

    candidates_df = first_per_key(
        validated_df.filter(F.isnull(REASON)), ["disco_name"], FILING_ORDER
    )
    warehouse.add_members(DIM_DISCO, candidates_df, FILING_ORDER)
