"""lodgeflow.functions"""
