"""Streaming: the key-table writer, keyed-state folds, event-time sessions and restartable late windows."""
