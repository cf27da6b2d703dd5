"""Factories for the input events used in streaming job tests."""

from decimal import Decimal

from tests.support.rows import at


def clicks(event_type, *seconds):
    common_fields = {"user_id": "u", "session_id": "s", "event_type": event_type}
    return [
        {**common_fields, "log_offset": 0, "event_timestamp": at(second)}
        for second in seconds
    ]


def payment(offset, user_id, second, amount):
    fields = {
        "user_id": user_id,
        "transaction_time": at(second),
        "amount": Decimal(amount),
    }
    return {"log_offset": offset, **fields}


def profile(offset, customer_id, region):
    fields = {
        "customer_id": customer_id,
        "region": region,
        "is_deleted": region is None,
    }
    return {"log_offset": offset, "changed_at": at(0), **fields}
