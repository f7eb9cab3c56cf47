"""lodgeflow.sources"""
