"""Real-time sales metrics, using the card transaction stream as the source of sales."""
