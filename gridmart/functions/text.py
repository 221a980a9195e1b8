"""Identifiers, labels and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions.logic import ColumnOrName, as_column

OUTAGE_ID_LENGTH = 12


def outage_id_from_ticket(ticket_ref: ColumnOrName) -> Column:
    """Derive the outage id from a call-desk ticket reference."""
    return F.upper(F.substring(ticket_ref, 1, OUTAGE_ID_LENGTH))


def feeder_label(feeder_no: ColumnOrName, street: ColumnOrName) -> Column:
    """A location such as 'Feeder 07 / Mill Road'; null when either part is."""
    number = as_column(feeder_no)
    return F.concat(
        F.when(number.isNotNull(), F.format_string("Feeder %02d / ", number)), street
    )


def split_list(packed: ColumnOrName) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    return F.array_distinct(F.array_remove(F.split(F.trim(packed), " *, *"), ""))


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase a name and collapse its whitespace for matching. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \t\u00a0]+", " "))
