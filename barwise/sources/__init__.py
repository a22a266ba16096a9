"""Table sources and sinks: landed tables, the topic, the cache and the keyed bar stores."""
