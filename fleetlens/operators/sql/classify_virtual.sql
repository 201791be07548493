-- Virtual machine flag and hypervisor; first rule wins.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
h AS (
  SELECT resource_id, CASE
    WHEN lower(trim(hardware.model)) = 'virtual machine' THEN 'Hyper-V'
    WHEN contains(lower(trim(hardware.make)), 'vmware') OR contains(lower(trim(hardware.model)), 'vmware') THEN 'VMware'
    WHEN lower(trim(hardware.model)) = 'virtualbox' THEN 'VirtualBox'
    WHEN lower(trim(hardware.make)) = 'xen' THEN 'Xen'
    WHEN contains(lower(trim(hardware.make)), 'parallels') THEN 'Parallels' END AS hypervisor
  FROM snap)
SELECT resource_id, hypervisor IS NOT NULL AS is_vm, hypervisor FROM h
