"""Alerts and chat replies. Messages are written to outbox tables; the chat integration handles delivery."""
