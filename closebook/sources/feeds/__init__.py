"""Feeds that parse raw responses into typed rows. `FEEDS` maps each endpoint to its feed."""

from closebook.sources.feeds.base import Feed
from closebook.sources.feeds.cursor import (
    EXCHANGE_PRICES_V2,
    EXCHANGES_V2,
    PRICES_V2,
    SECURITIES_V2,
    SECURITY_DETAILS,
    TAG_HISTORY,
)
from closebook.sources.feeds.directory import SYMBOL_DIRECTORY
from closebook.sources.feeds.economic import ECONOMIC_SERIES
from closebook.sources.feeds.index_members import INDEX_MEMBERS
from closebook.sources.feeds.numbered import (
    EXCHANGE_PRICES_V1,
    EXCHANGES_V1,
    PRICES_V1,
    SECURITIES_V1,
)
from closebook.sources.feeds.quotes import QUOTES
from closebook.sources.feeds.time_series import TIME_SERIES

FEEDS: dict[str, Feed] = {
    feed.endpoint: feed
    for feed in (
        SYMBOL_DIRECTORY,
        INDEX_MEMBERS,
        ECONOMIC_SERIES,
        TIME_SERIES,
        QUOTES,
        SECURITIES_V1,
        EXCHANGES_V1,
        PRICES_V1,
        EXCHANGE_PRICES_V1,
        EXCHANGES_V2,
        SECURITIES_V2,
        SECURITY_DETAILS,
        EXCHANGE_PRICES_V2,
        PRICES_V2,
        TAG_HISTORY,
    )
}
