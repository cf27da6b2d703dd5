"""Web analytics over the clickstream of a shop, a news site and a music player."""
