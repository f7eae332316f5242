"""Column expressions that parse user IDs and identify song plays in the activity log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the log's page and level columns.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
FREE = "free"
PAID = "paid"


def user_id(userid: Column | None = None) -> Column:
    """Parse ``userid`` as a 32-bit integer, returning null if it is invalid.

    Surrounding spaces, a sign and leading zeros are accepted. The regex is needed because a cast
    alone would also strip tabs and line breaks.
    """
    userid = F.col("userid") if userid is None else userid
    return F.when(userid.rlike(r"\A *[+-]?[0-9]+ *\z"), userid.try_cast("int"))


def is_play() -> Column:
    """Return whether the event is a song play."""
    return F.col("page") == PLAY_PAGE
