"""lodgeflow.plans"""
