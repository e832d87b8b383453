"""Lazy DataFrame operators: loyalty, subscriptions, billing and extensions."""
