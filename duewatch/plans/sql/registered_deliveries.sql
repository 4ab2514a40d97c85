-- Deliveries whose sender is in the registry.
SELECT * FROM deliveries SEMI JOIN partner_registry USING (partner_id)
