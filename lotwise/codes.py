"""Auction status, call kind and outcome codes. Matching is exact, including case and whitespace."""

# Auction statuses. Closed and Cancelled are terminal states.
ACTIVE = "Active"
CLOSED = "Closed"
CANCELLED = "Cancelled"
STATUSES = (ACTIVE, CLOSED, CANCELLED)

# Call kinds. History calls are read-only.
ADD = "add"
BID = "bid"
CANCEL = "cancel"
CLOSE = "close"
HISTORY = "history"
MUTATING_KINDS = (ADD, BID, CANCEL, CLOSE)
KINDS = (*MUTATING_KINDS, HISTORY)

# Call outcomes.
ACCEPTED = "ACCEPTED"
PRODUCT_UNAVAILABLE = "PRODUCT_UNAVAILABLE"
ALREADY_LISTED = "ALREADY_LISTED"
CAMPAIGN_OVER = "CAMPAIGN_OVER"
EXPIRY_BEFORE_CAMPAIGN = "EXPIRY_BEFORE_CAMPAIGN"
EXPIRY_IN_PAST = "EXPIRY_IN_PAST"
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"
AUCTION_UNAVAILABLE = "AUCTION_UNAVAILABLE"
TOO_EARLY = "TOO_EARLY"
BID_TOO_LOW = "BID_TOO_LOW"
FIRST_BID_IGNORED = "FIRST_BID_IGNORED"
BID_ABOVE_CAP = "BID_ABOVE_CAP"
NOT_IN_AUCTION = "NOT_IN_AUCTION"

# History call outcomes.
LISTED = "LISTED"
EMPTY = "EMPTY"
NEVER_BID = "NEVER_BID"

# Marks a log row that passed validation.
VALID = "VALID"
