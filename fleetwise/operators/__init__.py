"""The maintenance jobs as DataFrame plans: validation, event
initialization, effectivity mapping and the audit reports."""
