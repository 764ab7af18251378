-- Clean orders: one per order, with a device.
SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatch_orders WHERE device_id IS NOT NULL
