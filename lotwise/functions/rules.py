"""Auction business rules as column expressions.

Each ``*_rejection_reason`` function returns the code of the first rule a request violates, or null, so they can
be chained with ``coalesce`` in order of precedence. All date and amount bounds are inclusive.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions.money import money
from lotwise.functions.timestamps import at
from lotwise.settings import Settings

# Minimum opening price as a fraction of list price, for manufactured and purchased products.
FLOOR_RATIO_MANUFACTURED = Decimal("0.50")
FLOOR_RATIO_PURCHASED = Decimal("0.75")
# Auction duration when the request does not specify an expiry.
DEFAULT_DURATION = timedelta(days=7)
# Maximum arrival delay before a call is considered late.
ALLOWED_DELAY = timedelta(minutes=10)


def has_status(status: str) -> Column:
    """Return whether an auction has exactly this status. Status is never inferred from the current time."""
    return F.col("status") == status


def is_winning_bid() -> Column:
    """Return whether a bid, joined to its auction, is that auction's recorded winner."""
    return has_status(codes.CLOSED) & F.col("bid_id").eqNullSafe(F.col("winner_bid"))


def is_late(delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether a call arrived more than ``delay`` after its event time."""
    return F.col("received_at") > F.col("ts") + F.lit(delay)


def floor_price() -> Column:
    """Return a product's minimum opening price."""
    floor_ratio = F.when(~F.col("make_flag"), F.lit(FLOOR_RATIO_PURCHASED)).otherwise(
        F.lit(FLOOR_RATIO_MANUFACTURED)
    )
    return money(F.col("list_price") * floor_ratio)


def cap_price(settings: Settings) -> Column:
    """Return the maximum allowed bid for a product."""
    return money(F.col("list_price") * F.lit(Decimal(repr(settings.max_price_ratio))))


def opening_amount(settings: Settings) -> Column:
    """Return the opening price for a requested ``amount``, given ``floor_price`` and ``cap_price``.

    A price above the cap is lowered to one increment below the cap, to leave room for a higher bid.
    """
    adjusted_amount = F.greatest("amount", "floor_price")
    return money(
        F.when(F.col("amount").isNull(), F.col("floor_price"))
        .when(
            adjusted_amount > F.col("cap_price"),
            F.col("cap_price") - F.lit(settings.min_increase),
        )
        .otherwise(adjusted_amount)
    )


def listing_start(settings: Settings) -> Column:
    """Return the bidding start time for a listing requested at ``ts``."""
    return F.greatest("ts", at(settings.campaign_start))


def listing_expiry(settings: Settings) -> Column:
    """Return the bidding end time: the requested ``expire_date``, or the start plus the default duration."""
    expiry = F.coalesce(
        "expire_date", listing_start(settings) + F.lit(DEFAULT_DURATION)
    )
    return (
        F.least(expiry, at(settings.campaign_end)) if settings.clamp_expiry else expiry
    )


def listing_date_rejection_reason(settings: Settings) -> Column:
    """Validate a listing request's ``ts`` and requested ``expire_date``."""
    return (
        F.when(F.col("ts") > at(settings.campaign_end), codes.CAMPAIGN_OVER)
        .when(
            F.col("expire_date") < at(settings.campaign_start),
            codes.EXPIRY_BEFORE_CAMPAIGN,
        )
        .when(F.col("expire_date") < F.col("ts"), codes.EXPIRY_IN_PAST)
    )


def bidder_rejection_reason() -> Column:
    """Validate a bid's ``known_customer`` flag."""
    return F.when(~F.col("known_customer"), codes.UNKNOWN_CUSTOMER)


def bid_window_rejection_reason(settings: Settings) -> Column:
    """Validate a bid's ``ts`` against its auction's dates and the campaign end."""
    deadline = F.least("expire_date", at(settings.campaign_end))
    is_unavailable = F.col("auction_id").isNull() | (F.col("ts") > deadline)
    is_too_early = F.col("ts") < F.col("start_date")
    return F.when(is_unavailable, codes.AUCTION_UNAVAILABLE).when(
        is_too_early, codes.TOO_EARLY
    )


def least_amount(settings: Settings) -> Column:
    """Return the minimum acceptable bid given ``high_bid``, which is also the amount of an automatic bid."""
    return F.coalesce(
        F.col("high_bid") + F.lit(settings.min_increase), "initial_bid_price"
    )


def offered_amount(settings: Settings) -> Column:
    """Return a bid's explicit ``amount``, falling back to the automatic bid amount."""
    return F.coalesce("amount", least_amount(settings))


def bid_amount_rejection_reason(settings: Settings) -> Column:
    """Validate a bid's ``amount`` against ``high_bid``, the opening price and ``cap_price``."""
    rejection_reason = F.when(
        F.col("amount") < least_amount(settings), codes.BID_TOO_LOW
    )
    if not settings.accept_explicit_first_bid:
        is_explicit_first_bid = F.col("amount").isNotNull() & F.col("high_bid").isNull()
        rejection_reason = rejection_reason.when(
            is_explicit_first_bid, codes.FIRST_BID_IGNORED
        )
    return rejection_reason.when(
        offered_amount(settings) > F.col("cap_price"), codes.BID_ABOVE_CAP
    )


def outcome(*rejection_reasons: Column) -> Column:
    """Return the first non-null rejection reason, or ACCEPTED if there is none."""
    return F.coalesce(*rejection_reasons, F.lit(codes.ACCEPTED))


def is_accepted() -> Column:
    """Return whether an evaluated call was accepted."""
    return F.col("outcome") == codes.ACCEPTED


def reason(settings: Settings) -> Column:
    """Map a rejected call's ``outcome`` code to a user-facing message."""
    campaign_start = f"{settings.campaign_start:%Y-%m-%d %H:%M:%S}"
    messages = {
        codes.PRODUCT_UNAVAILABLE: "The product is unknown, no longer sold or has no clearance stock.",
        codes.ALREADY_LISTED: "The product is in an auction that has not been closed or cancelled.",
        codes.CAMPAIGN_OVER: "The campaign has ended and takes no further listings.",
        codes.EXPIRY_BEFORE_CAMPAIGN: f"The auction would expire before the campaign starts at {campaign_start}.",
        codes.EXPIRY_IN_PAST: "The requested expiry had already passed when the call was made.",
        codes.UNKNOWN_CUSTOMER: "Only customers with an account can bid.",
        codes.AUCTION_UNAVAILABLE: "The product has no auction that still takes bids.",
        codes.TOO_EARLY: "Bidding on this auction has not started yet.",
        codes.BID_TOO_LOW: "The offer is below the least amount the auction accepts.",
        codes.FIRST_BID_IGNORED: "Only an automatic bid can open an auction, so the offer was not stored.",
        codes.BID_ABOVE_CAP: "The offer is above the product's price cap.",
        codes.NOT_IN_AUCTION: "The product has no Active auction to cancel.",
        codes.NEVER_BID: "The customer has no bid on record.",
    }
    return F.create_map(*(F.lit(text) for entry in messages.items() for text in entry))[
        F.col("outcome")
    ]
