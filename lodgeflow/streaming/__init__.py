"""lodgeflow.streaming"""
