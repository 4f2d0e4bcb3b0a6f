"""Column expressions for stream names and market metrics on the quote table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from tickloom.functions.columns import ColumnOrName, double


def stream_name(symbol: ColumnOrName, channel: ColumnOrName) -> Column:
    """Build the `<symbol>@<channel>` name that the exchange uses to route a subscription."""
    return concat(symbol, lit("@"), channel)


def mid_price(quote: Column | None = None) -> Column:
    """Return the bid-ask midpoint of the current row, or of the `quote` struct if given."""
    get_field = col if quote is None else quote.getField
    return (double(get_field("bestbidprice")) + double(get_field("bestaskprice"))) / 2


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    return 10_000 * (double("bestaskprice") - double("bestbidprice")) / mid_price()


def bid_share() -> Column:
    """Return the bid quantity as a fraction of the total quoted quantity."""
    return double("bestbidqty") / (double("bestbidqty") + double("bestaskqty"))


def quoted_depth() -> Column:
    """Return the total notional value at the best bid and ask."""
    bid_notional = double("bestbidprice") * double("bestbidqty")
    return bid_notional + double("bestaskprice") * double("bestaskqty")
