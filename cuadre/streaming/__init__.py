"""Structured Streaming jobs that consume the purchase messages topic.

Messages can arrive arbitrarily late, so no job sets a watermark. Without one the state store
would grow without bound, so jobs keep their state in tables instead. Every job can be stopped
and restarted with the same target without losing or duplicating messages.
"""
