-- Deliveries whose sender is null or not in the registry.
SELECT * FROM deliveries ANTI JOIN partner_registry USING (partner_id)
